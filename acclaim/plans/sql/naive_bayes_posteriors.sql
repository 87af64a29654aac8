-- uses: feature_matrix, holdout_split, stratified_folds
-- Every product's score by the model of each training set: 'fit', 'all', or all but one fold.
WITH cells AS (
    SELECT *
    FROM feature_matrix
    WHERE feature IN ('mean_votes', 'verified_share', 'review_majority', 'review_pos', 'review_neg', 'summary_neg',
                      'image_share', 'review_pos_neg_ratio', 'first_review_scaled', 'max_votes', 'review_span_scaled')
), members AS (
    SELECT 'fit' AS training_set, asin FROM holdout_split WHERE subset = 'fit'
    UNION ALL
    SELECT 'all', asin FROM holdout_split
    UNION ALL
    SELECT 'without ' || unnest(list_filter(range(10), lambda other: other != fold)), asin FROM stratified_folds
), training AS (
    SELECT * FROM members JOIN cells USING (asin)
), smoothing AS (
    SELECT training_set, 1e-9 * coalesce(nullif(max(variance), 0), 1) AS addition
    FROM (SELECT training_set, var_pop(value) AS variance FROM training GROUP BY training_set, feature)
    GROUP BY training_set
), moments AS (
    SELECT training_set, label AS class, feature, count(*) AS n, avg(value) AS m, var_pop(value) + addition AS v
    FROM training JOIN smoothing USING (training_set)
    GROUP BY training_set, label, feature, addition
), scores AS (
    SELECT training_set, asin, class, ln(n) - sum(ln(v) / 2 + pow(value - m, 2) / (2 * v)) AS score
    FROM cells JOIN moments USING (feature)
    GROUP BY training_set, asin, class, n
), odds AS (
    SELECT *, exp(score - max(score) OVER (PARTITION BY training_set, asin)) AS relative FROM scores
)
SELECT training_set, asin, sum(class * relative) / sum(relative) AS probability,
       (probability > 0.5)::INTEGER AS prediction
FROM odds
GROUP BY training_set, asin
