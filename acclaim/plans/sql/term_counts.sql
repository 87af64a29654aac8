-- uses: product_documents
WITH words AS (
    SELECT asin, split, 'review' AS text, unnest(string_split(joined_reviews, ' ')) AS term FROM product_documents
    UNION ALL
    SELECT asin, split, 'summary', unnest(string_split(joined_summaries, ' ')) FROM product_documents
)
SELECT asin, split, text, term, count(*) AS term_count
FROM words
WHERE length(term) > 1
GROUP BY asin, split, text, term
