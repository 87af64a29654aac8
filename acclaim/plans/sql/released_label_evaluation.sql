-- uses: predictions_export
WITH labels AS (
    SELECT DISTINCT asin, split, CASE WHEN awesomeness IN (0, 1) THEN awesomeness END AS label FROM released_labels
)
SELECT split, count(label) AS labelled, count(label) FILTER (prediction IS NULL) AS unscored,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM labels LEFT JOIN predictions_export USING (asin, split)
GROUP BY split
