WITH grid AS (
    SELECT list(v) AS vs, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h,
        min(v) AS origin, max(v) - min(v) AS width, unnest(range(200)) AS i
    FROM (SELECT outcome_by::DOUBLE AS v FROM odi_matches WHERE outcome_type = 'runs')
    WHERE v IS NOT NULL
    HAVING min(v) < max(v)
)
SELECT i::INT AS i, origin + i * width / 199 AS x,
    list_avg([exp(-pow((x - v) / h, 2) / 2) FOR v IN vs]) / (h * sqrt(2 * pi())) AS density,
    density * n * width / 20 AS scaled
FROM grid
ORDER BY i
