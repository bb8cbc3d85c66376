-- Each price's bin among three of equal width, and its place on a scale of 0 to 4.
WITH binned AS (
    SELECT car_id, price, min(price) OVER () AS lo, max(price) OVER () - lo AS width,
           CASE WHEN 3 * (price - lo) <= width THEN 0 WHEN 3 * (price - lo) <= 2 * width THEN 1
                WHEN price IS NOT NULL THEN 2 END AS bin
    FROM car_prices
)
SELECT car_id, price, bin, lo + bin * width / 3 - if(bin = 0, width / 1000, 0) AS bin_low,
       lo + (bin + 1) * width / 3 AS bin_high, ['bad', 'medium', 'good'][bin + 1] AS bin_label,
       ['B', 'A', 'B'][bin + 1] AS shared_label, 4 * (price - lo) / nullif(width, 0) AS rescaled
FROM binned
