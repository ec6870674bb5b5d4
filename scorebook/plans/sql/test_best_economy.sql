-- Halves are rounded away from zero in whole ten-thousandths.
SELECT player, sign(runs) * ((20000 * abs(runs) + balls) // (2 * balls)) / 10000 AS economy,
    balls AS deliveries
FROM (
    SELECT bowler AS player, sum(runs_total) AS runs, count(*) AS balls
    FROM test_matches JOIN deliveries USING (match_id)
    GROUP BY ALL
)
WHERE balls > 50
ORDER BY economy NULLS FIRST, player NULLS FIRST
LIMIT 5
