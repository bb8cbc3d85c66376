-- Both regressions' sums of squares in closed form. With two predictors the F tail has one too.
WITH runs AS (
    SELECT 'kg' AS model, kg_nic AS y, kg_tar AS a, kg_co AS b FROM cigarette_tests WHERE NOT isnan(y + a + b)
    UNION ALL SELECT 'mn', mn_nic AS y, mn_tar AS a, mn_co AS b FROM cigarette_tests WHERE NOT isnan(y + a + b)
), moments AS (
    SELECT model, count(y) AS n, var_pop(y) AS yy, var_pop(a) AS aa, var_pop(b) AS bb,
           covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS yb
    FROM (VALUES ('kg'), ('mn')) models(model) LEFT JOIN runs USING (model)
    GROUP BY model
), sums AS (
    SELECT model, n, if(n >= 4 AND aa * bb - ab * ab > 2e-12 * aa * bb, n * yy, NULL) AS tss,
           tss - n * (bb * ay * ay - 2 * ab * ay * yb + aa * yb * yb) / (aa * bb - ab * ab) AS residual,
           if(residual <= 1e-12 * tss, 0, residual) AS rss, tss - rss AS ess,
           ess / 2 / nullif(rss / (n - 3), 0) AS f_value, pow(1 + 2 * f_value / (n - 3), -(n - 3) / 2) AS tail
    FROM moments
)
SELECT model, n, tss, ess, rss, ess / nullif(tss, 0) AS r2, 1 - (1 - r2) * (n - 1) / (n - 3) AS adjusted_r2,
       f_value, if(tail < 1e-9, 0, tail) AS p_value, tail < 0.05 AS is_significant
FROM sums
