SELECT split, count(*) AS row_count, coalesce(sum(awesomeness), 0)::BIGINT AS label_sum,
       count(DISTINCT asin) AS product_count,
       count(DISTINCT asin) FILTER (awesomeness = 1) AS positive_products,
       count(DISTINCT asin) FILTER (awesomeness = 0) AS negative_products,
       positive_products / nullif(positive_products + negative_products, 0) AS positive_share
FROM released_labels
GROUP BY split
