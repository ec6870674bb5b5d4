-- uses: all_matches
SELECT format, season, team, count(*) AS played,
    count(*) FILTER (outcome_winner = team) AS won,
    count(outcome_winner) - won AS lost,
    played - won - lost AS undecided,
    100 * won / played AS win_percentage
FROM (SELECT *, unnest(list_distinct(teams)) AS team FROM all_matches)
GROUP BY format, season, team
