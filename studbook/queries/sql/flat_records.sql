-- The landing records with one column per leaf, and their day.
SELECT
    * EXCLUDE (weight, height, image),
    weight.imperial AS "weight.imperial",
    weight.metric AS "weight.metric",
    height.imperial AS "height.imperial",
    height.metric AS "height.metric",
    image.id AS "image.id",
    image.url AS "image.url",
    image.width AS "image.width",
    image.height AS "image.height",
    regexp_extract(source_file, 'run_date=([0-9-]+)', 1) AS run_date
FROM breed_records
