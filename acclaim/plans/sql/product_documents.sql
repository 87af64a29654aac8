-- uses: clean_text
SELECT asin, split, awesomeness, count(review_id) AS review_rows,
       coalesce(string_agg(review_clean, ' ' ORDER BY review_id), '') AS joined_reviews,
       coalesce(string_agg(summary_clean, ' ' ORDER BY review_id), '') AS joined_summaries
FROM products LEFT JOIN reviews USING (split, asin) LEFT JOIN clean_text USING (review_id)
GROUP BY asin, split, awesomeness
