WITH ${configured_urls},
tried AS (
    SELECT *, list_position(statuses[1:3], 200) AS success,
           CASE WHEN url IS NULL THEN 'config_error'
                WHEN target IN (SELECT file_path FROM raw_files) AND do_overwrite IS NOT TRUE THEN 'skipped'
                WHEN success IS NULL THEN 'failed' ELSE 'downloaded' END AS status
    FROM resolved LEFT JOIN remote_files USING (url)
)
SELECT dataset_id, url, target, status,
       (CASE status WHEN 'downloaded' THEN success WHEN 'failed' THEN 3 ELSE 0 END)::INT AS attempts,
       if(status = 'downloaded', octet_length(file_bytes), NULL) AS size_bytes,
       if(status = 'downloaded', sha256(file_bytes), NULL) AS sha256
FROM tried
