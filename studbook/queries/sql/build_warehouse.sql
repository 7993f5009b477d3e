-- uses: landed_records as breed_records, table_statuses
SELECT * FROM table_statuses
