-- uses: tfidf_weights
WITH training AS (
    SELECT asin, awesomeness AS label FROM products WHERE split = 'train'
)
SELECT term, count(*) FILTER (label = 0) AS documents_0, count(*) FILTER (label = 1) AS documents_1,
       sum(if(label = 0, weight, 0)) / (SELECT nullif(count(*), 0) FROM training WHERE label = 0) AS mean_weight_0,
       sum(if(label = 1, weight, 0)) / (SELECT nullif(count(*), 0) FROM training WHERE label = 1) AS mean_weight_1
FROM tfidf_weights JOIN training USING (asin)
GROUP BY term
