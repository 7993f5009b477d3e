-- Cleaned records with their numbers. "integers" holds id, picture width, picture height and the
-- two life-span bounds; "measures" holds the sorted numbers of pounds, kilograms, inches and
-- centimetres.
-- uses: clean_records
SELECT
    *,
    list_transform(
        stored_integers || [string_split(life_span, '-')[1], string_split(life_span, '-')[2]],
        lambda text, place: CASE
            WHEN NOT regexp_full_match(text, '[\s\v]*[+-]?\d+(\.\d+)?[\s\v]*') THEN NULL
            WHEN place = 1 THEN TRY_CAST(TRY_CAST(text AS DECIMAL(30, 0)) AS BIGINT)
            ELSE TRY_CAST(TRY_CAST(text AS DECIMAL(30, 0)) AS INTEGER)
        END
    ) AS integers,
    list_transform(
        ["weight.imperial", "weight.metric", "height.imperial", "height.metric"],
        lambda text: list_sort(CAST(regexp_extract_all(text, '\d+(?:\.\d*)?') AS DOUBLE[]))
    ) AS measures,
    list_filter(
        [
            {'field_name': 'id', 'raw_value': if(integers[1] IS NULL, stored_integers[1], NULL)},
            {'field_name': 'image.width', 'raw_value': if(integers[2] IS NULL, stored_integers[2], NULL)},
            {'field_name': 'image.height', 'raw_value': if(integers[3] IS NULL, stored_integers[3], NULL)},
            {
                'field_name': 'life_span',
                'raw_value': if(life_span IS NOT NULL AND integers[4] + integers[5] IS NULL, stored_life_span, NULL)
            }
        ],
        lambda finding: finding.raw_value IS NOT NULL
    ) AS findings
FROM clean_records
