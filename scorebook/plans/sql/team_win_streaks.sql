-- uses: dated_matches
WITH results AS (
    SELECT format, team, match_id, min(list_min(days_played)) AS match_date,
        count(*) FILTER (outcome_winner = team) > 0 AS won
    FROM (SELECT *, unnest(teams) AS team FROM dated_matches)
    WHERE team IS NOT NULL
    GROUP BY ALL
    HAVING match_date IS NOT NULL
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY format, team ORDER BY match_date, match_id)
        - row_number() OVER (PARTITION BY format, team, won ORDER BY match_date, match_id) AS island
    FROM results
), best AS (
    SELECT format, team, count(*) AS wins,
        min(match_date) AS first_date, max(match_date) AS last_date
    FROM islands
    WHERE won
    GROUP BY format, team, island
    QUALIFY row_number() OVER (PARTITION BY format, team ORDER BY wins DESC, island) = 1
)
SELECT format, team, played, coalesce(wins, 0) AS longest, first_date, last_date
FROM (SELECT format, team, count(*) AS played FROM results GROUP BY ALL)
LEFT JOIN best USING (format, team)
