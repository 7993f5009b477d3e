-- uses: stage_history
SELECT * FROM stage_history WHERE run_date = (SELECT max(run_date) FROM flat_records)
