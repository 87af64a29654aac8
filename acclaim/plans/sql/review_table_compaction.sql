-- uses: scored_reviews_checkpoint
SELECT *, CASE WHEN unix_review_time >= 0 AND unix_review_time < epoch(DATE '2100-01-01')
               THEN year(make_timestamp(unix_review_time * 1000000)) ELSE 0 END::INTEGER AS batch
FROM scored_reviews_checkpoint
