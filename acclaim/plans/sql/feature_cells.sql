-- uses: numeric_features
-- One row per product and feature, nulls included.
WITH cells AS (
    SELECT *
    FROM (SELECT asin, split, awesomeness, COLUMNS(* EXCLUDE (asin, split, awesomeness))::DOUBLE FROM numeric_features)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (asin, split, awesomeness))))
)
SELECT asin, split, CASE WHEN split = 'train' AND awesomeness IN (0, 1) THEN awesomeness END AS label, feature, x,
       list_position([
           'unique_reviewers', 'mean_votes', 'verified_share', 'review_majority', 'summary_majority', 'review_compound',
           'summary_compound', 'review_pos', 'summary_pos', 'review_neg', 'summary_neg', 'review_pos_neg_ratio',
           'summary_pos_neg_ratio', 'summary_review_ratio', 'image_share', 'first_review_scaled', 'max_votes',
           'mean_review_words', 'review_count', 'review_span_scaled', 'mean_summary_words', 'verified_count',
           'first_review_time'], feature) AS position
FROM cells
