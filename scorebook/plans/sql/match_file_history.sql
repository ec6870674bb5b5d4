-- uses: checked_documents
WITH openers AS (
    SELECT * FROM checked_documents
    WHERE status = 'accepted'
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY match_id ORDER BY modified_at, file_id)
)
SELECT match_id, (row_number() OVER history)::INT AS version, file_id,
    modified_at AS valid_from,
    lead(modified_at) OVER history AS valid_to,
    doc ->> '$.info.city' AS city,
    doc ->> '$.info.outcome.winner' AS outcome_winner
FROM openers
WINDOW history AS (PARTITION BY match_id ORDER BY modified_at, file_id)
