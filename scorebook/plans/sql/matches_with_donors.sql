-- Every routed match with the city and the event name it would be given, if it lacks them.
-- uses: routed_matches
SELECT *,
    (
        SELECT donor.city FROM routed_matches AS donor
        WHERE coalesce(own.city, '') = '' AND donor.venue = own.venue AND donor.city <> ''
        ORDER BY donor.format_rank, donor.match_id, donor.city
        LIMIT 1
    ) AS donated_city,
    (
        SELECT donor.event_name FROM routed_matches AS donor
        WHERE coalesce(own.event_name, '') = ''
            AND donor.event_name <> ''
            AND to_json(list_sort(donor.teams)) = to_json(list_sort(own.teams))
        ORDER BY
            CASE
                WHEN own.city IS NULL THEN donor.city IS DISTINCT FROM ''
                ELSE own.city = '' OR donor.city IS NOT DISTINCT FROM own.city
            END DESC,
            donor.format_rank, donor.match_id, donor.event_name
        LIMIT 1
    ) AS donated_event
FROM routed_matches AS own
