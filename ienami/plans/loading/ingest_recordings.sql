SELECT file_path,
       nullif(regexp_extract(file_path, '/recording_([0-9]{1,18})\.mp3$', 1), '')::BIGINT AS inquiry_id,
       printf('IQ%06d', inquiry_id) AS inquiry_code,
       octet_length(file_bytes) AS n_bytes,
       if(page_texts IS NULL, NULL, coalesce(list_aggregate(page_texts, 'string_agg', chr(10)), '')) AS transcript
FROM source_files
LEFT JOIN (
    SELECT * FROM doc_texts QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY updated_at DESC) = 1
) USING (file_path)
WHERE starts_with(file_path, 'audio/') AND ends_with(file_path, '.mp3')
