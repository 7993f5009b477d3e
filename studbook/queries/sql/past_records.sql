-- The landed records up to the default as-of date.
-- uses: landed_records
SELECT * FROM landed_records WHERE regexp_extract(source_file, 'run_date=([^/]+)', 1) <= '2026-03-10'
