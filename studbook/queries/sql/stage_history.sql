-- uses: typed_records
SELECT * EXCLUDE (is_unreadable) FROM typed_records
