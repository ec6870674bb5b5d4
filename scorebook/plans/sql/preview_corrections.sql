-- uses: all_matches, newest_documents, flatten_matches, flatten_deliveries
WITH headers AS (
    SELECT n.match_id, n.file_id, count(o.match_id) AS match_rows, [
        if(bool_or(o.match_type IS DISTINCT FROM nullif(n.match_type, '')), 'match_type', NULL),
        if(bool_or(o.season IS DISTINCT FROM nullif(n.season, '')), 'season', NULL),
        if(bool_or(o.venue IS DISTINCT FROM nullif(n.venue, '')), 'venue', NULL),
        if(bool_or(o.city IS DISTINCT FROM nullif(n.city, '')), 'city', NULL),
        if(bool_or(o.dates IS DISTINCT FROM n.dates), 'dates', NULL),
        if(bool_or(o.teams IS DISTINCT FROM n.teams), 'teams', NULL),
        if(bool_or(o.toss_winner IS DISTINCT FROM nullif(n.toss_winner, '')), 'toss_winner', NULL),
        if(bool_or(o.toss_decision IS DISTINCT FROM nullif(n.toss_decision, '')), 'toss_decision', NULL),
        if(bool_or(o.outcome_winner IS DISTINCT FROM nullif(n.outcome_winner, '')), 'outcome_winner', NULL),
        if(bool_or(o.outcome_type IS DISTINCT FROM nullif(n.outcome_type, '')), 'outcome_type', NULL),
        if(bool_or(o.outcome_by IS DISTINCT FROM n.outcome_by), 'outcome_by', NULL),
        if(bool_or(o.event_name IS DISTINCT FROM nullif(n.event_name, '')), 'event_name', NULL),
        if(bool_or(o.player_of_match IS DISTINCT FROM n.player_of_match), 'player_of_match', NULL)
    ] AS fields
    FROM flatten_matches n SEMI JOIN newest_documents USING (file_id)
    LEFT JOIN all_matches o ON o.match_id = n.match_id
    GROUP BY n.match_id, n.file_id
), balls AS (
    SELECT true AS is_old, * FROM deliveries
    UNION ALL
    SELECT false, match_id, innings, nullif(batting_team, ''), over_number, delivery_in_over,
        nullif(batter, ''), nullif(bowler, ''), nullif(non_striker, ''), runs_batter, runs_extras,
        runs_total, nullif(wicket_kind, ''), nullif(wicket_player_out, ''), wicket_fielders
    FROM flatten_deliveries SEMI JOIN newest_documents USING (file_id)
), positions AS (
    SELECT match_id,
        list_sort(list_distinct(list(ball) FILTER (is_old))) AS olds,
        list_sort(list_distinct(list(ball) FILTER (NOT is_old))) AS news,
        sum(runs_total) FILTER (is_old) AS old_runs, sum(runs_total) FILTER (NOT is_old) AS new_runs
    FROM (
        SELECT *, json_array(batting_team, batter, bowler, non_striker, runs_batter, runs_extras,
            runs_total, wicket_kind, wicket_player_out, wicket_fielders)::VARCHAR AS ball
        FROM balls)
    GROUP BY match_id, innings, over_number, delivery_in_over
)
SELECT match_id, file_id, match_rows,
    [field FOR field IN fields IF field IS NOT NULL AND match_rows > 0] AS changed_fields,
    count(news) FILTER (olds IS NULL) AS added,
    count(olds) FILTER (news IS NULL) AS removed,
    count(*) FILTER (olds <> news) AS altered,
    coalesce(sum(old_runs), 0)::BIGINT AS runs_before,
    coalesce(sum(new_runs), 0)::BIGINT AS runs_after
FROM headers LEFT JOIN positions USING (match_id)
GROUP BY match_id, file_id, match_rows, fields
