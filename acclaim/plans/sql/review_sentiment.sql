-- uses: text_scores
SELECT reviews.review_id,
       coalesce(r.compound, 0) AS review_compound, coalesce(r.pos, 0) AS review_pos, coalesce(r.neg, 0) AS review_neg,
       (review_compound > 0)::INTEGER AS review_flag,
       coalesce(s.compound, 0) AS summary_compound,
       coalesce(s.pos, 0) AS summary_pos, coalesce(s.neg, 0) AS summary_neg,
       (summary_compound > 0)::INTEGER AS summary_flag
FROM reviews
LEFT JOIN text_scores r ON r.review_id = reviews.review_id AND r.text = 'review'
LEFT JOIN text_scores s ON s.review_id = reviews.review_id AND s.text = 'summary'
