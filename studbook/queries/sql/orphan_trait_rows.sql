-- uses: history_with_traits, stage_breeds
SELECT breed_id, trait_key, max(run_date) AS last_seen
FROM (SELECT breed_id, run_date, unnest(traits) AS trait_key FROM history_with_traits WHERE breed_id IS NOT NULL)
ANTI JOIN stage_breeds USING (breed_id)
GROUP BY ALL
