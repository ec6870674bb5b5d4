-- uses: all_matches
SELECT grouping(format, season, gender, team_type)::INT AS rolled_up,
    format, season, gender, team_type,
    count(*) AS matches, count(*) FILTER (outcome_result = 'win') AS wins,
    count(DISTINCT venue) AS venues,
    coalesce(sum(balls), 0)::BIGINT AS deliveries,
    coalesce(sum(runs), 0)::BIGINT AS total_runs,
    coalesce(sum(fallen), 0)::BIGINT AS wickets
FROM all_matches
LEFT JOIN (
    SELECT match_id, count(*) AS balls, sum(runs_total) AS runs, count(wicket_kind) AS fallen
    FROM deliveries GROUP BY ALL
) USING (match_id)
GROUP BY CUBE (format, season, gender, team_type)
HAVING count(*) > 0
