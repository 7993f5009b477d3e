-- uses: landed_records
SELECT
    * EXCLUDE (weight, height, venom_code, venom_name, image, source_file),
    weight.imperial AS weight_imperial, weight.metric AS weight_metric,
    height.imperial AS height_imperial, height.metric AS height_metric,
    venom_code, venom_name,
    image.id AS image_id, image.url AS image_url,
    image.width AS image_width, image.height AS image_height,
    source_file
FROM landed_records
