-- Every leaf without outer space separators, and the integer fields also as stored.
-- uses: flat_records
SELECT
    nullif(regexp_replace(COLUMNS(* EXCLUDE (source_file, run_date)), '^\p{Zs}+|\p{Zs}+$', '', 'g'), ''),
    source_file,
    run_date,
    [id, "image.width", "image.height"] AS stored_integers,
    life_span AS stored_life_span
FROM flat_records
