-- Ages per class on shared bins, whose number follows from the data.
WITH ages AS (
    SELECT pclass, age AS x FROM passengers WHERE pclass IS NOT NULL AND NOT isnan(age)
), figures AS (
    SELECT count(*) AS m, min(x) AS least, max(x) AS most, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM ages HAVING m > 0
), span AS (
    SELECT least - if(least = most, 0.5, 0) AS lo, most + if(least = most, 0.5, 0) AS hi,
           if(least = most, 1,
              greatest(ceil(log2(m) + 1), ceil((most - least) * pow(m, 1 / 3) / nullif(2 * iqr, 0))))::INT AS k
    FROM figures
), counts AS (
    SELECT pclass, least(floor((x - lo) / (hi - lo) * k + 1e-9), k - 1)::INT AS bin, count(*) AS n
    FROM ages, span GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(k))::INT AS bin FROM span, (SELECT DISTINCT pclass FROM ages)
)
SELECT pclass, bin, lo + bin * (hi - lo) / k AS bin_low, lo + (bin + 1) * (hi - lo) / k AS bin_high, coalesce(n, 0) AS n
FROM grid LEFT JOIN counts USING (pclass, bin)
