-- uses: all_matches
SELECT city, count(*) AS count
FROM all_matches
GROUP BY ALL
ORDER BY count DESC, city NULLS FIRST
LIMIT 10
