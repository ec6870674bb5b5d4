WITH scheduled AS (
    SELECT overs::BIGINT AS v FROM test_matches WHERE v IS NOT NULL
), bins AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS origin, greatest(max(v) - min(v), 1) AS width,
        unnest(range(15)) AS bin
    FROM scheduled HAVING count(*) > 0
)
SELECT bin::INT AS bin, origin + bin * width / 15 AS lo, origin + (bin + 1) * width / 15 AS hi,
    count(v) AS count
FROM bins LEFT JOIN scheduled
    ON (v - origin) * 15 >= bin * width AND ((v - origin) * 15 < (bin + 1) * width OR bin = 14)
GROUP BY ALL
ORDER BY bin
