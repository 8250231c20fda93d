SELECT file_id, file_name, octet_length(content) AS size_bytes, sha256(content) AS sha256 FROM inbox_files
