-- uses: numeric_features
SELECT * EXCLUDE (first_review_scaled, max_votes, mean_review_words, review_count, review_span_scaled,
                  mean_summary_words, verified_count)
FROM numeric_features
