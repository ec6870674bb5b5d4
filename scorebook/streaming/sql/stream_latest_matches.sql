-- uses: newest_documents
SELECT match_id, file_id, modified_at, doc ->> '$.info.city' AS city,
    doc ->> '$.info.outcome.winner' AS outcome_winner, issues
FROM newest_documents
