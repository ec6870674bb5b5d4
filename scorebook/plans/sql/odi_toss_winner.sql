SELECT toss_winner AS team, count(*) AS frequency
FROM odi_matches
GROUP BY ALL
ORDER BY frequency DESC, team NULLS FIRST
