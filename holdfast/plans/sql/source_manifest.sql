WITH ${configured_urls},
routes AS (
    SELECT dataset_id, 'config' AS route, url, target FROM resolved
    UNION ALL
    SELECT dataset_id, 'repository',
           'https://raw.datahost.example/' || repo_owner || '/' || repo_name || '/' || repo_branch
               || '/' || zip_file,
           destination || '/' || zip_file
    FROM dataset_sources
)
SELECT *, EXISTS (FROM raw_files WHERE file_path = target) AS present,
       target ILIKE '%.zip' AS extractable
FROM routes
