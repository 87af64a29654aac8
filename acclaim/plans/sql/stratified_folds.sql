-- uses: holdout_split
SELECT asin, label, ((row_number() OVER (PARTITION BY label ORDER BY draw, asin) - 1) % 10)::INTEGER AS fold,
       if(subset = 'fit', (row_number() OVER (PARTITION BY label, subset ORDER BY draw, asin) - 1) % 5, NULL)::INTEGER
           AS fit_fold
FROM holdout_split
