-- The landing table after the sound files have replaced their earlier rows.
-- uses: landed_records
SELECT * FROM breed_records WHERE source_file NOT IN (SELECT file_path FROM sound_files)
UNION ALL
SELECT * FROM landed_records
