-- Every ball of the accepted documents as JSON, with its place in the match.
-- uses: checked_documents
WITH sides AS (
    SELECT file_id, match_id, unnest(items) AS side, generate_subscripts(items, 1)::INT AS innings
    FROM (SELECT *, doc -> '$.innings[*]' AS items FROM checked_documents WHERE status = 'accepted')
), overs AS (
    SELECT * EXCLUDE (side), side ->> 'team' AS batting_team, unnest(side -> '$.overs[*]') AS item
    FROM sides
)
SELECT * EXCLUDE (item),
    (item ->> 'over')::INT AS over_number,
    generate_subscripts(item -> '$.deliveries[*]', 1)::INT AS delivery_in_over,
    unnest(item -> '$.deliveries[*]') AS ball
FROM overs
