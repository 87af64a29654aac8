-- uses: naive_bayes_posteriors
SELECT products.asin, split, probability, prediction
FROM products LEFT JOIN naive_bayes_posteriors scores ON scores.asin = products.asin AND training_set = 'all'
WHERE split != 'train'
