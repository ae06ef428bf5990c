WITH ${files},
${required}
SELECT dataset_id, required_file, file_path, file_path IN (SELECT file_path FROM raw_files) AS present,
       size_bytes, coalesce(size_bytes >= coalesce(min_file_size, 1), false) AS size_ok
FROM required LEFT JOIN files USING (file_path)
