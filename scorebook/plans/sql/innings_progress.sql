SELECT *, (sum(runs) OVER so_far)::BIGINT AS score,
    (sum(wickets) OVER so_far)::BIGINT AS wickets_down
FROM (
    SELECT match_id, innings, over_number, count(*) AS balls,
        coalesce(sum(runs_total), 0)::BIGINT AS runs, count(wicket_kind) AS wickets
    FROM (SELECT DISTINCT * FROM deliveries)
    WHERE over_number IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY match_id, innings ORDER BY over_number)
