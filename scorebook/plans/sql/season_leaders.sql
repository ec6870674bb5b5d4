-- uses: all_matches
WITH balls AS (
    FROM (SELECT DISTINCT * FROM deliveries)
    JOIN (SELECT DISTINCT format, season, match_id FROM all_matches) USING (match_id)
), totals AS (
    SELECT format, season, 'runs' AS measure, batter AS player, sum(runs_batter)::BIGINT AS total
    FROM balls GROUP BY ALL
    UNION ALL
    SELECT format, season, 'wickets', bowler, count(wicket_kind) FROM balls GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY format, season, measure ORDER BY total DESC))::INT AS place
FROM totals
WHERE player IS NOT NULL AND total > 0
QUALIFY place <= 3
