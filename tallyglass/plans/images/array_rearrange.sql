-- Each 64-element embedding folded, transposed, sliced, joined and stacked.
WITH rearranged AS (
    SELECT vec_id,
           list_transform(range(8), lambda r: embedding[8 * r + 1:8 * r + 8]) AS matrix,
           list_transform(range(4), lambda i:
               list_transform(range(4), lambda j: embedding[16 * i + 4 * j + 1:16 * i + 4 * j + 4])) AS tensor,
           list_transform(range(8), lambda c: list_transform(range(8), lambda r: embedding[8 * r + c + 1]))
               AS transposed,
           list_transform(range(1, 7), lambda r: embedding[8 * r + 2:8 * r + 7]) AS inner_block
    FROM embeddings WHERE len(embedding) = 64
), extended AS (
    SELECT * EXCLUDE (inner_block), flatten(transposed) AS transposed_flat,
           matrix[1] AS first_row, transposed[2] AS second_column, inner_block,
           matrix[1] || transposed[2] AS joined, [matrix[1], transposed[2]] AS stacked
    FROM rearranged
)
SELECT * FROM (SELECT vec_id FROM embeddings) LEFT JOIN extended USING (vec_id)
