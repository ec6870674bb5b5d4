-- uses: all_matches
SELECT match_id, coalesce(headers, 0) AS match_rows, coalesce(balls, 0) AS ball_rows,
    coalesce(places, 0) AS positions,
    CASE
        WHEN headers IS NULL THEN 'no_match'
        WHEN headers > 1 THEN 'repeated_match'
        WHEN balls IS NULL THEN 'no_balls'
        WHEN balls > places THEN 'repeated_balls'
        ELSE 'ok'
    END AS status
FROM (SELECT match_id, count(*) AS headers FROM all_matches GROUP BY ALL)
FULL JOIN (
    SELECT match_id, count(*) AS balls,
        count(DISTINCT (innings, over_number, delivery_in_over)) AS places
    FROM deliveries GROUP BY ALL
) USING (match_id)
