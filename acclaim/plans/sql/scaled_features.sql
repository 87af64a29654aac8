-- uses: feature_cells
WITH ranges AS (
    SELECT feature, min(x) AS low, max(x) AS high FROM feature_cells WHERE label IS NOT NULL GROUP BY feature
)
SELECT asin, feature, split, low, high, coalesce(10 * (x - low) / nullif(high - low, 0), 0) AS value
FROM feature_cells LEFT JOIN ranges USING (feature)
