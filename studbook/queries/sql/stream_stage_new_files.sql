-- uses: landed_records as breed_records, stage_history
SELECT
    run_date, source_file, breed_id, breed_name, breed_group,
    life_span_avg_years, weight_avg_kg, height_avg_cm, weight_class
FROM stage_history
