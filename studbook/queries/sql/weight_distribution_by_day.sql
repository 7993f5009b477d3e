-- uses: daily_weight_classes, snapshot_days
SELECT
    today.*,
    if(day_no = 1, NULL, today.breed_count - coalesce(earlier.breed_count, 0)) AS count_change
FROM daily_weight_classes AS today
JOIN snapshot_days ON snapshot_days.run_date = today.run_date
LEFT JOIN daily_weight_classes AS earlier
    ON earlier.run_date = previous_run_date AND earlier.weight_class = today.weight_class
