-- uses: holdout_split, naive_bayes_posteriors
SELECT subset, count(*) AS example_count,
       avg(-ln(least(greatest(if(label = 1, probability, 1 - probability), 1e-7), 1 - 1e-7))) AS log_loss,
       count(*) FILTER (label = prediction) / count(*) AS accuracy,
       sum(label * prediction) / (sum(prediction) + 1e-7) AS "precision",
       sum(label * prediction) / (sum(label) + 1e-7) AS recall,
       2 * "precision" * recall / ("precision" + recall + 1e-7) AS f1
FROM holdout_split JOIN naive_bayes_posteriors USING (asin)
WHERE training_set = 'fit'
GROUP BY subset
