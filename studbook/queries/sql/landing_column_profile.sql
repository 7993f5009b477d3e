-- uses: flat_records
SELECT
    run_date,
    field_name,
    count(*) AS n_records,
    count(*) - count(stored) AS n_null,
    count(*) FILTER (cleaned = '') AS n_blank,
    count(*) FILTER (cleaned NOT IN ('', stored)) AS n_padded,
    count(DISTINCT nullif(cleaned, '')) AS n_distinct,
    CAST(max(length(stored)) AS INTEGER) AS max_length
FROM (
    SELECT *, regexp_replace(stored, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS cleaned
    FROM flat_records UNPIVOT INCLUDE NULLS (stored FOR field_name IN (COLUMNS(* EXCLUDE (source_file, run_date))))
)
GROUP BY run_date, field_name
