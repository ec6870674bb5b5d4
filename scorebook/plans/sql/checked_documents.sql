-- Every file with its match id, its JSON and its status.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE '[]' END::JSON AS doc
    FROM (SELECT *, try(decode(content)) AS body FROM match_files)
), parts AS (
    SELECT *, doc -> 'info' AS info, to_json(doc -> '$.innings[*].overs[*].deliveries[*]') AS balls
    FROM parsed
), shapes AS (
    -- What stands where the schema has an object, a list and an integer.
    SELECT *,
        json_type(info, ['$', '$.toss', '$.event', '$.outcome', '$.outcome.by', '$.officials'])
            || json_type(doc, '$.innings[*]')
            || json_type(doc, '$.innings[*].overs[*]')
            || json_type(balls, '$[*]')
            || json_type(balls, '$[*].runs')
            || json_type(balls, '$[*].wickets[*]')
            || json_type(balls, '$[*].wickets[*].fielders[*]') AS objects,
        json_type(doc, ['$.info.dates', '$.info.teams', '$.info.player_of_match', '$.innings'])
            || json_type(doc, '$.info.officials.*')
            || json_type(doc, '$.innings[*].overs')
            || json_type(doc, '$.innings[*].overs[*].deliveries')
            || json_type(balls, '$[*].wickets')
            || json_type(balls, '$[*].wickets[*].fielders') AS lists,
        (doc -> ['$.info.balls_per_over', '$.info.match_type_number', '$.info.overs'])
            || (doc -> '$.info.outcome.by.*')
            || (doc -> '$.innings[*].overs[*].over')
            || (balls -> '$[*].runs.batter')
            || (balls -> '$[*].runs.extras')
            || (balls -> '$[*].runs.total') AS integers
    FROM (SELECT * REPLACE (coalesce(info, '{}') AS info) FROM parts)
)
SELECT file_id, source_path, modified_at, content, doc,
    regexp_replace(regexp_extract(source_path, '[^/]*$'), '(.)\.[^.]*$', '\1') AS match_id,
    CASE
        WHEN NOT ends_with(source_path, '.json') THEN 'ignored'
        WHEN json_type(doc) = 'OBJECT'
            AND list_has_all(['OBJECT', 'NULL'], objects)
            AND list_has_all(['ARRAY', 'NULL'], lists)
            AND [] = [
                item FOR item IN list_distinct(integers)
                IF item::VARCHAR <> coalesce(try_cast(item AS INT)::VARCHAR, 'null')
            ]
            THEN 'accepted'
        ELSE 'rejected'
    END AS status
FROM shapes
