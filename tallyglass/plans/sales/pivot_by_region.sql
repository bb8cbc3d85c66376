-- Daily takings with one column per region.
SELECT sold_on,
       (sum(coalesce(amount, 0)) FILTER (sales_region = 'North'))::BIGINT AS north,
       (sum(coalesce(amount, 0)) FILTER (sales_region = 'South'))::BIGINT AS south,
       (sum(coalesce(amount, 0)) FILTER (sales_region = 'East'))::BIGINT AS east,
       (sum(coalesce(amount, 0)) FILTER (sales_region = 'West'))::BIGINT AS west,
       (sum(coalesce(amount, 0)) FILTER (sales_region NOT IN ('North', 'South', 'East', 'West')))::BIGINT
           AS other_regions
FROM takings
WHERE sold_on IS NOT NULL AND sales_region IS NOT NULL
GROUP BY sold_on
