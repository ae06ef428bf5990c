WITH ${files}
SELECT dataset_id,
       if(file_path IS NULL, 0,
          row_number() OVER (PARTITION BY dataset_id ORDER BY string_split(file_path, '/')))::INT AS file_no,
       file_path, size_bytes
FROM dataset_sources LEFT JOIN files
  ON starts_with(file_path, destination || '/' || dataset_name || '/') AND ends_with(file_path, '.csv')
