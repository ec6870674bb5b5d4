-- uses: all_matches
WITH balls AS (
    SELECT *, count(batting_team) OVER (PARTITION BY match_id, innings, batting_team) AS votes
    FROM (SELECT DISTINCT * FROM deliveries)
), played AS (
    SELECT match_id, innings, first(batting_team ORDER BY votes DESC, batting_team) AS team,
        coalesce(sum(runs_total), 0) AS runs, count(wicket_kind) AS wickets
    FROM balls GROUP BY match_id, innings
), decided AS (
    SELECT row_number() OVER () AS row_id, format, match_id, outcome_winner, outcome_type, outcome_by
    FROM all_matches WHERE outcome_winner IS NOT NULL
), summed AS (
    SELECT d.*, count(innings) AS all_innings, count(team) AS named, count(DISTINCT team) AS sides,
        count(*) FILTER (team = outcome_winner) AS own_innings,
        sum(runs) FILTER (team = outcome_winner) AS own_runs, sum(runs) AS all_runs,
        arg_max(wickets, innings) FILTER (team = outcome_winner) AS last_wickets
    FROM decided d
    LEFT JOIN played p ON p.match_id = d.match_id AND (format = 'test' OR innings IN (1, 2))
    GROUP BY ALL
), judged AS (
    SELECT *, named = all_innings AND sides = 2 AND own_innings > 0 AS complete FROM summed
)
SELECT format, match_id, outcome_winner, outcome_type, outcome_by,
    if(complete, own_runs, NULL)::BIGINT AS winner_runs,
    if(complete, all_runs - own_runs, NULL)::BIGINT AS other_runs,
    CASE if(complete, outcome_type, NULL)
        WHEN 'runs' THEN winner_runs - other_runs
        WHEN 'wickets' THEN 10 - last_wickets
        WHEN 'innings' THEN all_innings - 2 * own_innings
    END AS margin,
    CASE
        WHEN all_innings = 0 THEN 'no_balls'
        WHEN NOT complete THEN 'incomplete'
        WHEN winner_runs <= other_runs THEN 'winner_differs'
        WHEN margin <> outcome_by THEN 'margin_differs'
        ELSE 'ok'
    END AS status
FROM judged
