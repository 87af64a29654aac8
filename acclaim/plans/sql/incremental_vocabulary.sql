-- uses: clean_text, tfidf_vocabulary
WITH early AS (
    SELECT asin, unnest(string_split(review_clean, ' ')) AS term
    FROM products JOIN reviews USING (split, asin) JOIN clean_text USING (review_id)
    WHERE split = 'train' AND unix_review_time < 1514764800
)
SELECT term, count(DISTINCT asin) AS previous_count, document_count, idf
FROM tfidf_vocabulary LEFT JOIN early USING (term)
GROUP BY term, document_count, idf
