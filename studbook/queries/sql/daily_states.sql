-- The row that stands for each id on each day.
-- uses: stage_history, snapshot_days
SELECT
    breed_id,
    snapshot_days.*,
    weight_class,
    struct_pack(breed_name, breed_group, life_span_avg_years, weight_avg_kg, height_avg_cm) AS state,
    count(*) OVER (PARTITION BY breed_id, run_date) AS n_records
FROM stage_history JOIN snapshot_days USING (run_date)
WHERE breed_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY breed_id, run_date
    ORDER BY
        breed_name DESC NULLS LAST, breed_group DESC NULLS LAST, life_span_avg_years DESC NULLS LAST,
        weight_avg_kg DESC NULLS LAST, height_avg_cm DESC NULLS LAST
) = 1
