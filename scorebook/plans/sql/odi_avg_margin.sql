SELECT season, avg(outcome_by) AS avg_margin
FROM odi_matches
WHERE outcome_type = 'runs'
GROUP BY ALL
ORDER BY season NULLS FIRST
