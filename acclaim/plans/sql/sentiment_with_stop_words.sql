-- uses: text_scores, review_sentiment
SELECT usual.review_id,
       coalesce(kept.compound, 0) AS compound, coalesce(kept.pos, 0) AS pos, coalesce(kept.neg, 0) AS neg,
       (coalesce(kept.compound, 0) > 0)::INTEGER AS flag, flag != usual.review_flag AS flag_changed
FROM review_sentiment usual
LEFT JOIN text_scores kept ON kept.review_id = usual.review_id AND kept.text = 'unfiltered'
