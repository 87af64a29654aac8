WITH reviewed AS (
    SELECT split, asin, count(*) AS review_rows FROM reviews WHERE asin IS NOT NULL GROUP BY split, asin
)
SELECT split, asin, coalesce(reviewed.review_rows, 0) AS review_rows,
       CASE WHEN reviewed.asin IS NULL THEN 'no_reviews' WHEN products.asin IS NULL THEN 'no_product' ELSE 'matched' END
           AS status,
       coalesce(awesomeness IN (0, 1), false) AS labelled
FROM reviewed FULL JOIN products USING (split, asin)
