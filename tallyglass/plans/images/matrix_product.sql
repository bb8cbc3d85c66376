-- The images' upper halves, transposed, times their lower halves.
WITH cells AS (
    SELECT image_id, unnest(range(784)) AS place, unnest(flatten(pixels))::BIGINT AS grey
    FROM digit_images
    WHERE len(pixels) = 28 AND len(list_filter(pixels, lambda r: len(r) = 28 AND list_count(r) = 28)) = 28
), sums AS (
    SELECT a.place AS i, b.place - 392 AS j, sum(a.grey * b.grey) AS entry
    FROM cells a JOIN cells b USING (image_id)
    WHERE a.place < 392 AND b.place >= 392 AND a.grey <> 0 AND b.grey <> 0
    GROUP BY ALL
)
SELECT i::INT AS i, j::INT AS j, coalesce(entry, 0)::BIGINT AS entry
FROM range(392) upper_half(i) CROSS JOIN range(392) lower_half(j) LEFT JOIN sums USING (i, j)
