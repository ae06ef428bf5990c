WITH ${files}
SELECT file_path, size_bytes, sha256(content) AS sha256, sha1(content) AS sha1, md5(content) AS md5
FROM files
