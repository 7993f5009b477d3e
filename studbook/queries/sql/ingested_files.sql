-- The raw folder after the winning responses have been stored.
-- uses: winning_responses
SELECT file_path, response_id, coalesce(winning_responses.payload, raw_files.payload) AS payload
FROM raw_files FULL JOIN winning_responses USING (file_path)
