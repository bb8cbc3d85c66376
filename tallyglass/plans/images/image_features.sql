-- Whole images as scaled vectors, and labels as indicator arrays.
SELECT image_id, split_name,
       coalesce(len(pixels) = 28 AND len(list_filter(pixels, lambda r: len(r) = 28 AND list_count(r) = 28)) = 28,
                false) AS is_whole,
       CASE WHEN is_whole THEN list_transform(flatten(pixels), lambda grey: (grey / 255)::FLOAT) END AS features,
       CASE WHEN digit BETWEEN 0 AND 9 THEN list_transform(range(10), lambda i: (i = digit)::INT::FLOAT) END
           AS label_indicator
FROM digit_images
