-- Each whole image times the mean training image of each digit.
WITH whole AS (
    SELECT * FROM digit_images
    WHERE len(pixels) = 28 AND len(list_filter(pixels, lambda r: len(r) = 28 AND list_count(r) = 28)) = 28
), cells AS (
    SELECT image_id, digit, split_name, unnest(range(784)) AS place, unnest(flatten(pixels)) AS grey FROM whole
), means AS (
    SELECT digit AS j, place, avg(grey) AS mean FROM cells WHERE split_name = 'train' GROUP BY ALL
), sums AS (
    SELECT image_id, j, sum(grey * mean) AS entry FROM cells JOIN means USING (place) WHERE grey <> 0 GROUP BY ALL
)
SELECT image_id, j::INT AS j, coalesce(entry, 0) AS entry
FROM whole CROSS JOIN range(10) digits(j) LEFT JOIN sums USING (image_id, j)
