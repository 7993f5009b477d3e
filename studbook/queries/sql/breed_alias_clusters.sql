-- uses: stage_breeds
WITH RECURSIVE links AS (
    SELECT DISTINCT breed_id, unnest([
        'name ' || lower(breed_name), 'name ' || lower(alt_breed_name),
        'code ' || alt_breed_code, 'picture ' || breed_image_id
    ]) AS link
    FROM stage_breeds
    WHERE breed_id IS NOT NULL
),
reached (breed_id, other_id) AS (
    SELECT breed_id, breed_id FROM links
    UNION
    SELECT reached.breed_id, far.breed_id
    FROM reached JOIN links AS near ON near.breed_id = other_id JOIN links AS far USING (link)
)
SELECT breed_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY breed_id
