WITH pairs AS (
    SELECT season, batter AS player, runs_batter FROM odi_matches JOIN deliveries USING (match_id)
), leaders AS (
    SELECT player FROM pairs
    GROUP BY player
    ORDER BY sum(runs_batter) DESC NULLS LAST, player NULLS FIRST
    LIMIT 5
)
SELECT season, player, sum(runs_batter)::BIGINT AS total_runs
FROM pairs JOIN leaders USING (player)
GROUP BY ALL
ORDER BY season NULLS FIRST, player
