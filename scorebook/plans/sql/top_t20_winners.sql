SELECT outcome_winner AS team, count(*) FILTER (outcome_result = 'win') AS wins
FROM t20_matches
GROUP BY ALL
HAVING wins > 0
ORDER BY wins DESC, team NULLS FIRST
LIMIT 5
