-- uses: term_counts
SELECT split, term, row_number() OVER (PARTITION BY split ORDER BY term) - 1 AS term_index,
       count(*) AS document_count, ln((1 + documents) / (1 + count(*))) + 1 AS idf
FROM term_counts JOIN (SELECT split, count(*) AS documents FROM products GROUP BY split) USING (split)
WHERE text = 'review'
GROUP BY split, term, documents
