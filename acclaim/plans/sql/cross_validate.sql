-- uses: stratified_folds, naive_bayes_posteriors
WITH folds AS (
    SELECT fold,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM stratified_folds JOIN naive_bayes_posteriors USING (asin)
    WHERE training_set = 'without ' || fold
    GROUP BY fold
)
SELECT *, avg(f1) OVER () AS mean_f1, stddev_pop(f1) OVER () AS std_f1 FROM folds
