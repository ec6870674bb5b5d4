-- uses: checked_documents
SELECT file_id, match_id,
    lower(coalesce(info ->> 'match_type', '')) AS match_type,
    info ->> 'season' AS season,
    info ->> 'venue' AS venue,
    info ->> 'city' AS city,
    coalesce((info -> 'dates')::VARCHAR[], []) AS dates,
    coalesce((info -> 'teams')::VARCHAR[], []) AS teams,
    info ->> '$.toss.winner' AS toss_winner,
    info ->> '$.toss.decision' AS toss_decision,
    info ->> '$.outcome.result' AS outcome_result,
    info ->> '$.outcome.winner' AS outcome_winner,
    json_keys(info, '$.outcome.by')[1] AS outcome_type,
    (info ->> '$.outcome.by.*')[1]::INT AS outcome_by,
    info ->> '$.event.name' AS event_name,
    info ->> '$.event.match_number' AS event_match_number,
    (info ->> 'balls_per_over')::INT AS balls_per_over,
    (info ->> 'match_type_number')::INT AS match_type_number,
    (info ->> 'overs')::INT AS overs,
    info ->> 'gender' AS gender,
    list_sort([
        {'role': entry.key, 'names': entry.value}
        FOR entry IN map_entries((info -> 'officials')::MAP(VARCHAR, VARCHAR[]))
    ]) AS officials,
    (info -> 'player_of_match')::VARCHAR[] AS player_of_match,
    info ->> 'team_type' AS team_type
FROM (SELECT *, doc -> 'info' AS info FROM checked_documents WHERE status = 'accepted')
