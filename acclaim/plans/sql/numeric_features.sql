-- uses: product_activity, product_timing, product_text_lengths, product_sentiment, majority_sentiment
SELECT asin, split, awesomeness, unique_reviewers, mean_votes, verified_share, review_majority, summary_majority,
       review_compound, summary_compound, review_pos, summary_pos, review_neg, summary_neg, review_pos_neg_ratio,
       summary_pos_neg_ratio, summary_review_ratio, image_share, first_review_time, first_review_scaled, max_votes,
       mean_review_words, review_count, review_span_scaled, mean_summary_words, verified_count
FROM products
JOIN product_activity USING (split, asin)
JOIN product_timing USING (split, asin)
JOIN product_text_lengths USING (split, asin)
JOIN product_sentiment USING (split, asin)
JOIN majority_sentiment USING (split, asin)
