-- Halves are rounded up in whole hundredths of a percent.
SELECT teams, count(*) AS total_matches, count(*) FILTER (outcome_result = 'win') AS wins,
    ((20000 * wins + total_matches) // (2 * total_matches)) / 100 AS win_percentage
FROM test_matches
GROUP BY teams
ORDER BY win_percentage DESC
