SELECT *, 100 * runs / balls AS strike_rate,
    100 * sum(runs) OVER career / sum(balls) OVER career AS usual_strike_rate
FROM (
    SELECT batter, bowler, count(DISTINCT match_id) AS matches, count(*) AS balls,
        coalesce(sum(runs_batter), 0)::BIGINT AS runs,
        count(*) FILTER (wicket_player_out = batter) AS dismissals
    FROM (SELECT DISTINCT * FROM deliveries)
    WHERE batter IS NOT NULL AND bowler IS NOT NULL
    GROUP BY ALL
)
WINDOW career AS (PARTITION BY batter)
