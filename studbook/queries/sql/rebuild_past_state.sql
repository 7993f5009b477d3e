-- uses: past_records as breed_records, longest_lived_ranking
SELECT * FROM longest_lived_ranking
