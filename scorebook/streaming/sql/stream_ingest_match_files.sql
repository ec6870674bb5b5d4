-- uses: flatten_matches, flatten_deliveries
SELECT file_id, flatten_matches.match_id, match_type, count(innings) AS deliveries,
    coalesce(sum(runs_total), 0)::BIGINT AS total_runs, count(wicket_kind) AS wickets
FROM flatten_matches LEFT JOIN flatten_deliveries USING (file_id)
GROUP BY ALL
