-- The staged rows of all days with their distinct temperament tokens and traits.
-- uses: stage_history
SELECT
    *,
    list_distinct(regexp_split_to_array(lower(temperament), '\p{Zs}*,\p{Zs}*')) AS tokens,
    list_filter(tokens, lambda token: length(token) BETWEEN 1 AND 30) AS traits
FROM stage_history
