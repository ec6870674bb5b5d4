WITH balls AS (
    SELECT *,
        1 + count(wicket_kind) OVER (
            PARTITION BY match_id, innings ORDER BY over_number, delivery_in_over
            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) AS stand
    FROM (SELECT DISTINCT * FROM deliveries)
    WHERE over_number IS NOT NULL
)
SELECT match_id, innings, stand::INT AS stand,
    list_sort(list_distinct(list(batter) || list(non_striker))) AS batters,
    count(*) AS balls, coalesce(sum(runs_total), 0)::BIGINT AS runs,
    count(wicket_kind) > 0 AS broken
FROM balls
GROUP BY ALL
