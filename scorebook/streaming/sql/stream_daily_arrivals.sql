-- uses: checked_documents
SELECT make_timestamp(epoch_us(modified_at))::DATE AS modified_date,
    if(contains(source_path, '/'), split_part(source_path, '/', 1), '') AS folder,
    count(*) AS files, sum(octet_length(content))::BIGINT AS total_bytes,
    count(*) FILTER (status = 'rejected') AS rejected
FROM checked_documents
GROUP BY ALL
