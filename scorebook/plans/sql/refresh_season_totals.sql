-- A full recount, which the refreshed totals have to equal.
-- uses: newest_documents, flatten_matches, flatten_deliveries
SELECT season, batter AS player, count(*) AS balls,
    coalesce(sum(runs_batter), 0)::BIGINT AS total_runs
FROM (
    SELECT season, batter, runs_batter
    FROM deliveries JOIN odi_matches USING (match_id) ANTI JOIN newest_documents USING (match_id)
    UNION ALL
    SELECT nullif(season, ''), nullif(batter, ''), runs_batter
    FROM flatten_deliveries
    JOIN flatten_matches USING (file_id)
    SEMI JOIN newest_documents USING (file_id)
    WHERE contains(match_type, 'odi') AND NOT contains(match_type, 'test')
)
GROUP BY ALL
