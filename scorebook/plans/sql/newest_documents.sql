-- Each match's newest accepted document, with its number of issues.
-- uses: checked_documents
SELECT *, count(*) OVER (PARTITION BY match_id) AS issues
FROM checked_documents
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY modified_at DESC, file_id DESC) = 1
