-- uses: holdout_split, naive_bayes_posteriors
SELECT asin, label, probability, prediction
FROM holdout_split JOIN naive_bayes_posteriors USING (asin)
WHERE training_set = 'fit' AND subset = 'holdout'
