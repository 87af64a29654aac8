-- uses: clean_text
SELECT split, asin, sum(review_words) / count(*) AS mean_review_words,
       sum(summary_words) / count(*) AS mean_summary_words
FROM reviews JOIN clean_text USING (review_id)
WHERE asin IS NOT NULL
GROUP BY split, asin
