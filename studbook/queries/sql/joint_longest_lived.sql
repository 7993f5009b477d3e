-- uses: longest_lived_ranking
SELECT breed_name, breed_group, life_span_avg_years FROM longest_lived_ranking WHERE life_span_rank = 1
