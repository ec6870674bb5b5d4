SELECT batter AS player, count(*) AS balls, (SELECT count(batter) FROM deliveries) AS all_balls
FROM deliveries
WHERE batter IS NOT NULL
GROUP BY batter
HAVING 1000 * count(*) >= (SELECT count(batter) FROM deliveries)
