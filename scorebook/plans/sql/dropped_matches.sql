-- uses: matches_with_donors
SELECT match_id, match_type, season, teams, 'no_format' AS reason
FROM raw_matches
WHERE NOT regexp_matches(match_type, 'test|odi|t20', 'i')
UNION ALL
SELECT match_id, match_type, season, teams, if(season IS NULL, 'no_season', 'no_event_name')
FROM matches_with_donors
WHERE season IS NULL OR coalesce(donated_event, event_name) IS NULL
