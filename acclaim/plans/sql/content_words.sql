-- uses: letter_words
SELECT review_id, (row_number() OVER (PARTITION BY review_id ORDER BY place) - 1)::INTEGER AS position, word
FROM letter_words
WHERE text = 'review' AND NOT is_stop_word
