SELECT bowler AS player, count(wicket_kind) AS wickets
FROM t20_matches JOIN deliveries USING (match_id)
GROUP BY ALL
HAVING wickets > 0
ORDER BY wickets DESC, player NULLS FIRST
LIMIT 10
