-- uses: ingested_files as raw_files, snapshot_files
SELECT file_path, response_id, strlen(payload) AS n_bytes, sha256(payload) AS sha256
FROM raw_files SEMI JOIN snapshot_files USING (file_path)
