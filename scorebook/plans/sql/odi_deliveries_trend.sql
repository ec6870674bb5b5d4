SELECT season, count(*) AS total_deliveries
FROM odi_matches JOIN deliveries USING (match_id)
GROUP BY ALL
ORDER BY season NULLS FIRST
