-- uses: feature_cells
SELECT asin, position, feature, split, label, coalesce(x, 0) AS value FROM feature_cells
