-- uses: typed_records
WITH judged AS (
    SELECT
        *,
        struct_pack(*COLUMNS(* EXCLUDE (source_file))) AS variant,
        CASE
            WHEN is_unreadable THEN 'unreadable'
            WHEN breed_id IS NULL THEN 'missing_id'
            WHEN breed_name IS NULL THEN 'missing_name'
            WHEN life_span_min_years > life_span_max_years THEN 'inverted_range'
        END AS fault
    FROM typed_records
)
SELECT
    run_date, source_file, breed_id, breed_name, life_span_avg_years, weight_class,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN count(DISTINCT to_json(variant)) OVER same_id > 1 THEN 'conflict'
        WHEN row_number() OVER (same_id ORDER BY source_file) = 1 THEN 'accepted'
        ELSE 'copy'
    END AS verdict
FROM judged
WINDOW same_id AS (PARTITION BY run_date, breed_id, fault)
