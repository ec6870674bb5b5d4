-- uses: all_matches
SELECT venue, count(*) AS count
FROM all_matches
GROUP BY ALL
ORDER BY count DESC, venue NULLS FIRST
LIMIT 10
