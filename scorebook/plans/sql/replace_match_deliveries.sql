-- uses: newest_documents, flatten_deliveries
SELECT match_id, action, count(*) AS deliveries,
    coalesce(sum(runs_total), 0)::BIGINT AS total_runs, count(wicket_kind) AS wickets
FROM (
    SELECT match_id, 'kept' AS action, runs_total, wicket_kind
    FROM deliveries ANTI JOIN newest_documents USING (match_id)
    UNION ALL
    SELECT match_id, if(match_id IN (SELECT match_id FROM deliveries), 'replaced', 'inserted'),
        runs_total, nullif(wicket_kind, '')
    FROM flatten_deliveries SEMI JOIN newest_documents USING (file_id)
)
GROUP BY ALL
