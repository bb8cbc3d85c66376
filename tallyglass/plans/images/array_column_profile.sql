-- The shapes that occur in the images and in the embeddings.
WITH images AS (SELECT list_transform(pixels, lambda r: coalesce(len(r), 0)) AS lengths FROM digit_images),
shapes AS (
    SELECT 'pixels' AS column_name, 2 AS n_dimensions, 'int' AS element_type,
           len(lengths) || 'x' || coalesce(list_max(lengths), 0) AS shape, list_unique(lengths) > 1 AS is_ragged,
           list_sum(lengths) AS elements
    FROM images
    UNION ALL
    SELECT 'embedding', 1, 'float', len(embedding)::VARCHAR, len(embedding) < 0, len(embedding) FROM embeddings
)
SELECT * EXCLUDE (elements), count(*) AS n_arrays, coalesce(sum(elements), 0)::BIGINT AS n_elements FROM shapes GROUP BY ALL
