-- uses: feature_cells
SELECT label, feature, count(*) AS product_count, count(x) AS value_count, avg(x) AS mean, var_samp(x) AS variance
FROM feature_cells
WHERE label IS NOT NULL
GROUP BY label, feature
