-- uses: review_sentiment, product_sentiment
WITH shares AS (
    SELECT split, asin, sum(review_flag) / count(*) AS positive_review_share,
           sum(summary_flag) / count(*) AS positive_summary_share
    FROM reviews JOIN review_sentiment USING (review_id)
    GROUP BY split, asin
)
SELECT split, asin, positive_review_share, positive_summary_share,
       (positive_review_share >= 0.5)::INTEGER AS review_majority,
       (positive_summary_share >= 0.5)::INTEGER AS summary_majority,
       (round(review_compound, 9) >= 0.5)::INTEGER AS review_mean_high,
       (round(summary_compound, 9) >= 0.5)::INTEGER AS summary_mean_high
FROM shares JOIN product_sentiment USING (split, asin)
