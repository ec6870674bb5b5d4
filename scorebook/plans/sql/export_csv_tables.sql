-- The source tables themselves, which the exported ones have to equal.
-- uses: all_matches
SELECT format, match_id,
    nullif(season, '') AS season, nullif(venue, '') AS venue, nullif(city, '') AS city,
    dates, teams, outcome_by, nullif(event_name, '') AS event_name, player_of_match,
    coalesce(balls, 0) AS deliveries,
    coalesce(runs, 0)::BIGINT AS total_runs,
    coalesce(hands, 0)::BIGINT AS fielders
FROM all_matches
LEFT JOIN (
    SELECT match_id, count(*) AS balls, sum(runs_total) AS runs, sum(len(wicket_fielders)) AS hands
    FROM deliveries GROUP BY ALL
) USING (match_id)
