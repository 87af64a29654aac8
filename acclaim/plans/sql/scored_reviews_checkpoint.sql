-- uses: clean_text, review_sentiment
SELECT review_id, split, asin, reviewer_id, unix_review_time, vote, verified, image, review_clean, summary_clean,
       review_compound, review_pos, review_neg, review_flag, summary_compound, summary_pos, summary_neg, summary_flag
FROM reviews JOIN clean_text USING (review_id) JOIN review_sentiment USING (review_id)
