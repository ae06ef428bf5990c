WITH ${files}
SELECT dataset_id, sha256(content) AS actual_sha256,
       CASE actual_sha256 = expected_sha256 WHEN true THEN 'match' WHEN false THEN 'mismatch'
            ELSE 'missing' END AS status
FROM dataset_sources LEFT JOIN files ON file_path = destination || '/' || zip_file
WHERE expected_sha256 IS NOT NULL
