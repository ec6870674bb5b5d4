-- uses: matches_with_donors
SELECT format, match_id, coalesce(donated_event, event_name) AS event_name,
    donated_event IS NOT NULL AS filled
FROM matches_with_donors
