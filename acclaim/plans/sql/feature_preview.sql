-- uses: product_features
SELECT * FROM product_features ORDER BY asin LIMIT 4
