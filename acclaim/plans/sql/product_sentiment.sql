-- uses: review_sentiment
WITH means AS (
    SELECT split, asin, sum(round(COLUMNS('_(compound|pos|neg)$') * 10000)::BIGINT) / (10000 * count(*))
    FROM reviews JOIN review_sentiment USING (review_id)
    WHERE asin IS NOT NULL
    GROUP BY split, asin
)
SELECT split, asin, review_compound, summary_compound, review_pos, summary_pos, review_neg, summary_neg,
       (review_pos + 1) / (review_neg + 1) AS review_pos_neg_ratio,
       (summary_pos + 1) / (summary_neg + 1) AS summary_pos_neg_ratio,
       (summary_compound + 1) / nullif(review_compound + 1, 0) AS summary_review_ratio
FROM means
