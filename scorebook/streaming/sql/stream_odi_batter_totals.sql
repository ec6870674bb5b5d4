SELECT batter AS player, count(*) AS balls, sum(runs_batter)::BIGINT AS total_runs
FROM odi_matches JOIN deliveries USING (match_id)
GROUP BY ALL
