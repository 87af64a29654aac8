-- uses: product_features
WITH origins AS (
    SELECT split, asin,
           CASE count(*) FILTER (unix_review_time < 1514764800)
               WHEN count(*) THEN 'first' WHEN 0 THEN 'update' ELSE 'both' END
               AS origin
    FROM reviews
    GROUP BY split, asin
)
SELECT product_features.*, origin FROM product_features JOIN origins USING (split, asin)
