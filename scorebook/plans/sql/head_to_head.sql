-- uses: dated_matches
SELECT format, team_a, team_b, count(*) AS played,
    count(*) FILTER (outcome_winner = team_a) AS a_wins,
    count(*) FILTER (outcome_winner = team_b) AS b_wins,
    played - a_wins - b_wins AS undecided,
    max(list_max(days_played)) AS last_played
FROM (SELECT *, list_min(teams) AS team_a, list_max(teams) AS team_b FROM dated_matches)
WHERE len(teams) = 2 AND team_a < team_b
GROUP BY format, team_a, team_b
