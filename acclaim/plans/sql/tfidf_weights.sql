-- uses: term_counts, tfidf_vocabulary
SELECT asin, term, split, term_count,
       term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY asin)) AS weight
FROM term_counts JOIN tfidf_vocabulary USING (term)
WHERE text = 'review'
