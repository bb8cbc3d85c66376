-- The numbers of each passenger's categories, which are learnt from those whose fate is known.
WITH cells AS (
    SELECT passenger_id, survived IS NOT NULL AS is_training,
           unnest(range(4)) AS place, unnest([sex, ticket, cabin, embarked]) AS category
    FROM passengers
), categories AS (
    SELECT place, category, row_number() OVER (ORDER BY place, category) - 1 AS position,
           row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, category) = 1 AS is_mode
    FROM cells WHERE is_training AND category IS NOT NULL
    GROUP BY place, category
)
SELECT passenger_id, is_training, (SELECT count(*) FROM categories) AS n_features,
       coalesce(list(known.position ORDER BY known.position) FILTER (known.position IS NOT NULL), []) AS positions
FROM cells
LEFT JOIN categories AS modes ON modes.place = cells.place AND modes.is_mode
LEFT JOIN categories AS known ON known.place = cells.place AND known.category = coalesce(cells.category, modes.category)
GROUP BY passenger_id, is_training
