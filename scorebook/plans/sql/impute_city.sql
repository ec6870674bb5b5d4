-- uses: matches_with_donors
SELECT format, match_id, venue, coalesce(donated_city, city) AS city,
    donated_city IS NOT NULL AS filled
FROM matches_with_donors
