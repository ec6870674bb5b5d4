-- uses: routed_matches
SELECT format, season, event_name, match_id,
    coalesce(given, coalesce(max(given) OVER whole, 0) + row_number() OVER alike)::INT
        AS event_match_number,
    given IS NULL AS filled
FROM (SELECT *, trunc(try_cast(event_match_number AS DECIMAL(18, 6))) AS given FROM routed_matches)
WHERE season IS NOT NULL AND event_name IS NOT NULL
WINDOW
    whole AS (PARTITION BY format, season, event_name),
    alike AS (PARTITION BY format, season, event_name, given IS NULL ORDER BY match_id)
