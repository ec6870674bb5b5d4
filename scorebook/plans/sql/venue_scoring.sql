-- uses: all_matches
SELECT format, venue, count(*) AS matches, min(total) AS lowest, max(total) AS highest,
    avg(total) AS mean_total, median(total::DOUBLE) AS median_total
FROM (
    SELECT match_id, coalesce(sum(runs_total), 0)::BIGINT AS total
    FROM (SELECT DISTINCT * FROM deliveries WHERE innings = 1)
    GROUP BY ALL
)
JOIN (SELECT DISTINCT format, venue, match_id FROM all_matches) USING (match_id)
GROUP BY ALL
