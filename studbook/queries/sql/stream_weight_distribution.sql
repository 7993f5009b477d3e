-- uses: daily_weight_classes
SELECT * FROM daily_weight_classes WHERE run_date = (SELECT max(run_date) FROM flat_records)
