-- uses: stream_weight_distribution
SELECT * EXCLUDE (run_date) FROM stream_weight_distribution
