-- uses: confusion_matrix
WITH classes AS (
    SELECT label, product_count AS correct, sum(product_count) OVER (PARTITION BY label) AS support,
           sum(product_count) OVER (PARTITION BY prediction) AS predicted
    FROM confusion_matrix
    QUALIFY label = prediction
), measures AS (
    SELECT label, support, coalesce(correct / nullif(predicted, 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM classes
), scopes AS (
    SELECT label::VARCHAR AS scope, p, r, f, support FROM measures
    UNION ALL
    SELECT 'macro', avg(p), avg(r), avg(f), sum(support) FROM measures
    UNION ALL
    SELECT 'weighted', sum(COLUMNS(['p', 'r', 'f']) * support) / greatest(sum(support), 1), sum(support) FROM measures
)
SELECT scope, p AS "precision", r AS recall, f AS f1, support::BIGINT AS support,
       (SELECT sum(correct) / greatest(sum(support), 1) FROM classes) AS accuracy
FROM scopes
