-- Every cell of the takings by region against product, and by day against region.
WITH sales AS (
    SELECT 'region_by_product' AS pivot_name, sales_region AS row_label, product AS column_label, amount FROM takings
    UNION ALL
    SELECT 'day_by_region', strftime(sold_on, '%Y-%m-%d'), sales_region, amount FROM takings
), cells AS (
    SELECT pivot_name, row_label, column_label, coalesce(sum(amount), 0)::BIGINT AS total,
           CASE WHEN pivot_name = 'day_by_region' THEN avg(amount) END AS mean
    FROM sales WHERE row_label IS NOT NULL AND column_label IS NOT NULL GROUP BY 1, 2, 3
), labels AS (
    SELECT pivot_name, column_label, (row_number() OVER (PARTITION BY pivot_name ORDER BY column_label))::INT AS column_no
    FROM cells GROUP BY 1, 2
)
SELECT pivot_name, row_label, column_label, column_no, total, mean
FROM (SELECT DISTINCT pivot_name, row_label FROM cells) JOIN labels USING (pivot_name)
LEFT JOIN cells USING (pivot_name, row_label, column_label)
