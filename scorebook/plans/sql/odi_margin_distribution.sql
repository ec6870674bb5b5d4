WITH margins AS (
    SELECT outcome_by::BIGINT AS v FROM odi_matches WHERE outcome_type = 'runs' AND v IS NOT NULL
), bins AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS origin, greatest(max(v) - min(v), 1) AS width,
        unnest(range(20)) AS bin
    FROM margins HAVING count(*) > 0
)
SELECT bin::INT AS bin, origin + bin * width / 20 AS lo, origin + (bin + 1) * width / 20 AS hi,
    count(v) AS count
FROM bins LEFT JOIN margins
    ON (v - origin) * 20 >= bin * width AND ((v - origin) * 20 < (bin + 1) * width OR bin = 19)
GROUP BY ALL
ORDER BY bin
