required AS (
    SELECT DISTINCT dataset_id, min_file_size, required_file,
           destination || '/' || dataset_name || '/' || required_file AS file_path
    FROM (SELECT *, unnest(required_files) AS required_file FROM dataset_sources)
    WHERE required_file IS NOT NULL
)
