-- Each distinct ball once for every format that holds its match.
-- uses: all_matches
SELECT *
FROM (SELECT DISTINCT * FROM deliveries)
JOIN (SELECT DISTINCT format, match_id FROM all_matches) USING (match_id)
