files AS (
    SELECT file_path, coalesce(file_bytes, ''::BLOB) AS content, octet_length(content) AS size_bytes
    FROM raw_files WHERE NOT is_dir
)
