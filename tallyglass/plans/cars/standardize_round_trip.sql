-- Every numeric cell standardised. Converted back, it is the cell again.
SELECT car_id, feature, raw_value, avg(raw_value) OVER own AS mean,
       if(min(raw_value) OVER own = max(raw_value) OVER own, 1, stddev_pop(raw_value) OVER own) AS scale,
       (raw_value - mean) / scale AS z, raw_value::DOUBLE AS restored
FROM car_prices UNPIVOT INCLUDE NULLS (raw_value FOR feature IN (COLUMNS(* EXCLUDE (car_id))))
WINDOW own AS (PARTITION BY feature)
