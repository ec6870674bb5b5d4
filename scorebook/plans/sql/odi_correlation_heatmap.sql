WITH readings AS (
    SELECT reading,
        unnest(['match_type_number', 'overs', 'outcome_by_numeric']) AS attribute,
        unnest([match_type_number, overs, outcome_by]) AS v
    FROM (SELECT *, row_number() OVER () AS reading FROM odi_matches WHERE outcome_by IS NOT NULL)
    -- A reading without values keeps all nine cells when there is no other.
    UNION ALL SELECT 0, unnest(['match_type_number', 'overs', 'outcome_by_numeric']), NULL
)
SELECT a.attribute AS col_a, b.attribute AS col_b,
    CASE
        WHEN count(DISTINCT a.v) FILTER (b.v IS NOT NULL) > 1
            AND count(DISTINCT b.v) FILTER (a.v IS NOT NULL) > 1
        THEN corr(a.v, b.v)
    END AS corr
FROM readings AS a JOIN readings AS b USING (reading)
GROUP BY ALL
