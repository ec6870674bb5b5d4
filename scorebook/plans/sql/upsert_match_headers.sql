-- uses: all_matches, newest_documents, flatten_matches
SELECT format, match_id, 'kept' AS action, season, venue, city, teams,
    outcome_result, outcome_winner, outcome_type, outcome_by
FROM all_matches ANTI JOIN newest_documents USING (match_id)
UNION ALL
SELECT [f FOR f IN ['test', 'odi', 't20'] IF contains(match_type, f)][1] AS format, match_id,
    if(match_id IN (SELECT match_id FROM all_matches), 'updated', 'inserted'),
    nullif(season, ''), nullif(venue, ''), nullif(city, ''), teams,
    coalesce(nullif(outcome_result, ''), CASE WHEN outcome_type IS NOT NULL THEN 'win' END),
    nullif(outcome_winner, ''), nullif(outcome_type, ''), outcome_by
FROM flatten_matches SEMI JOIN newest_documents USING (file_id)
WHERE format IS NOT NULL
