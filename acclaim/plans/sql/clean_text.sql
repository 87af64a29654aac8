-- uses: letter_words, base_forms
WITH kept AS (
    SELECT * FROM letter_words JOIN base_forms USING (word) WHERE NOT is_stop_word
)
SELECT review_id,
       coalesce(string_agg(lemma, ' ' ORDER BY place) FILTER (text = 'review'), '') AS review_clean,
       coalesce(string_agg(lemma, ' ' ORDER BY place) FILTER (text = 'summary'), '') AS summary_clean,
       (count(*) FILTER (text = 'review'))::INTEGER AS review_words,
       (count(*) FILTER (text = 'summary'))::INTEGER AS summary_words
FROM reviews LEFT JOIN kept USING (review_id)
GROUP BY review_id
