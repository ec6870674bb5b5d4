SELECT season, count(*) FILTER (outcome_result = 'win') AS wins
FROM test_matches
GROUP BY ALL
HAVING wins > 0
ORDER BY season NULLS FIRST
