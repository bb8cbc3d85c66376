-- Each image's shape and, if it is whole, its sums, maximum and non-zero positions.
WITH images AS (
    SELECT image_id, pixels,
           CASE WHEN len(pixels) = 28 AND len(list_filter(pixels, lambda r: len(r) = 28 AND list_count(r) = 28)) = 28
                THEN flatten(pixels) END AS flat
    FROM digit_images
)
SELECT image_id, len(pixels)::INT AS height,
       if(pixels IS NULL, NULL, coalesce(list_max(list_transform(pixels, lambda r: len(r))), 0))::INT AS width,
       len(flatten(pixels))::INT AS n_elements,
       if(flat IS NULL, NULL, list_transform(pixels, lambda r: list_sum(r)::BIGINT)) AS row_sums,
       if(flat IS NULL, NULL, list_transform(range(1, 29), lambda c: list_sum(flat[c:784:28])::BIGINT)) AS column_sums,
       list_sum(flat)::BIGINT AS total, list_avg(flat) AS mean, list_max(flat) AS highest,
       (list_position(flat, list_max(flat)) - 1)::INT AS argmax,
       if(flat IS NULL, NULL, list_filter(range(784), lambda i: flat[i + 1] <> 0))::INT[] AS nonzero_indices,
       NOT list_contains(flat, 0) AS all_nonzero, list_min(flat) < 0 OR list_max(flat) > 0 AS any_nonzero
FROM images
