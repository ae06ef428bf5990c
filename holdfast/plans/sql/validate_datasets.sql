WITH ${files},
${required},
absent AS (
    SELECT dataset_id, string_agg(required_file, ',' ORDER BY required_file) AS names
    FROM required ANTI JOIN raw_files USING (file_path) GROUP BY dataset_id
)
SELECT dataset_id, file_path AS dataset_path,
       CASE WHEN is_dir IS NULL THEN 'not_found'
            WHEN if(is_dir, names IS NULL, size_bytes >= coalesce(min_file_size, 1)) THEN 'passed'
            ELSE 'failed' END AS verdict,
       if(is_dir, names, NULL) AS missing_files
FROM (SELECT *, destination || '/' || dataset_name AS file_path FROM dataset_sources)
LEFT JOIN raw_files USING (file_path) LEFT JOIN files USING (file_path) LEFT JOIN absent USING (dataset_id)
