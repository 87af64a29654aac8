-- uses: numeric_features
SELECT asin, split, awesomeness, unique_reviewers, verified_share, review_pos, review_neg, summary_pos, summary_neg,
       review_compound, summary_compound, review_pos_neg_ratio, summary_pos_neg_ratio, summary_review_ratio,
       first_review_scaled, max_votes, mean_review_words, review_count, review_span_scaled
FROM numeric_features
