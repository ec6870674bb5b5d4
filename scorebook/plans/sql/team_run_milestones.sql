-- uses: dated_matches
WITH positions AS (
    SELECT batting_team AS team, match_date, match_id, innings, over_number, delivery_in_over,
        sum(if(runs_total > 0, runs_total, 0)) AS runs
    FROM (SELECT DISTINCT * FROM deliveries)
    JOIN (
        SELECT match_id, min(list_min(days_played)) AS match_date FROM dated_matches GROUP BY ALL
    ) USING (match_id)
    WHERE team IS NOT NULL AND over_number IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT * EXCLUDE (runs),
        (sum(runs) OVER (
            PARTITION BY team ORDER BY match_date, match_id, innings, over_number, delivery_in_over
        ))::BIGINT AS running_total
    FROM positions
    WHERE runs > 0
), milestones AS (
    SELECT team, unnest(range(1000, max(running_total) + 1, 1000)) AS milestone
    FROM history GROUP BY team
)
SELECT milestones.*, history.* EXCLUDE (team)
FROM milestones ASOF JOIN history ON milestones.team = history.team AND milestone <= running_total
