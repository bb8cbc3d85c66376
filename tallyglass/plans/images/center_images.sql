-- Each whole image minus the mean image.
WITH cells AS (
    SELECT image_id, unnest(range(784)) AS i, unnest(flatten(pixels)) AS grey
    FROM digit_images
    WHERE len(pixels) = 28 AND len(list_filter(pixels, lambda r: len(r) = 28 AND list_count(r) = 28)) = 28
)
SELECT image_id, list(grey - mean ORDER BY i) AS centered, sum((grey - mean) * (grey - mean)) AS squared_distance
FROM cells JOIN (SELECT i, avg(grey) AS mean FROM cells GROUP BY i) USING (i)
GROUP BY image_id
