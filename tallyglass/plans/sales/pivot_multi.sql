-- Sums and means of three measures by day and region against product.
SELECT sold_on, sales_region,
       coalesce(sum(amount) FILTER (product = 'A'), 0)::BIGINT AS amount__sum__a,
       coalesce(sum(amount) FILTER (product = 'B'), 0)::BIGINT AS amount__sum__b,
       coalesce(sum(amount) FILTER (product NOT IN ('A', 'B')), 0)::BIGINT AS amount__sum__rest,
       coalesce(avg(amount) FILTER (product = 'A'), 0) AS amount__mean__a,
       coalesce(avg(amount) FILTER (product = 'B'), 0) AS amount__mean__b,
       coalesce(avg(amount) FILTER (product NOT IN ('A', 'B')), 0) AS amount__mean__rest,
       coalesce(sum(quantity) FILTER (product = 'A'), 0)::BIGINT AS quantity__sum__a,
       coalesce(sum(quantity) FILTER (product = 'B'), 0)::BIGINT AS quantity__sum__b,
       coalesce(sum(quantity) FILTER (product NOT IN ('A', 'B')), 0)::BIGINT AS quantity__sum__rest,
       coalesce(avg(quantity) FILTER (product = 'A'), 0) AS quantity__mean__a,
       coalesce(avg(quantity) FILTER (product = 'B'), 0) AS quantity__mean__b,
       coalesce(avg(quantity) FILTER (product NOT IN ('A', 'B')), 0) AS quantity__mean__rest,
       coalesce(sum(discount) FILTER (product = 'A'), 0)::BIGINT AS discount__sum__a,
       coalesce(sum(discount) FILTER (product = 'B'), 0)::BIGINT AS discount__sum__b,
       coalesce(sum(discount) FILTER (product NOT IN ('A', 'B')), 0)::BIGINT AS discount__sum__rest,
       coalesce(avg(discount) FILTER (product = 'A'), 0) AS discount__mean__a,
       coalesce(avg(discount) FILTER (product = 'B'), 0) AS discount__mean__b,
       coalesce(avg(discount) FILTER (product NOT IN ('A', 'B')), 0) AS discount__mean__rest
FROM takings
WHERE sold_on IS NOT NULL AND sales_region IS NOT NULL AND product IS NOT NULL
GROUP BY sold_on, sales_region
