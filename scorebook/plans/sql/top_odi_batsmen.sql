SELECT batter AS player, sum(runs_batter)::BIGINT AS total_runs
FROM odi_matches JOIN deliveries USING (match_id)
GROUP BY ALL
ORDER BY total_runs DESC NULLS LAST, player NULLS FIRST
LIMIT 10
