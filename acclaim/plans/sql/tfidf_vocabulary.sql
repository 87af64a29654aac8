-- uses: term_counts
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS document_count,
       ln((1 + (SELECT count(*) FROM products WHERE split = 'train')) / (1 + count(*))) + 1 AS idf
FROM term_counts
WHERE split = 'train' AND text = 'review'
GROUP BY term
