-- uses: clean_records
SELECT field_name, found_value, count(*) AS n_records, min(run_date) AS first_seen, max(run_date) AS last_seen
FROM (
    UNPIVOT (SELECT * EXCLUDE (source_file, stored_integers, stored_life_span) FROM clean_records)
    ON COLUMNS(* EXCLUDE (run_date)) INTO NAME field_name VALUE found_value
) AS seen
WHERE field_name IN (SELECT field_name FROM allowed_values WHERE NOT contains(field_name, '.'))
    AND NOT EXISTS (FROM allowed_values WHERE field_name = seen.field_name AND allowed_value = found_value)
GROUP BY ALL
