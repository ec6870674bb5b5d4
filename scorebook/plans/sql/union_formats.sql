-- uses: all_matches
SELECT format, match_id, match_type, season, venue, city, teams,
    outcome_result, outcome_winner, event_name, event_match_number
FROM all_matches
