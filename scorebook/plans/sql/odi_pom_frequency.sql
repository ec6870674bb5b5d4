SELECT player_of_match[1] AS player, count(*) AS frequency
FROM odi_matches
WHERE player IS NOT NULL
GROUP BY ALL
ORDER BY frequency DESC, player
LIMIT 10
