-- uses: text_tokens
SELECT review_id, text, place, word, word IN (SELECT word FROM stop_words) AS is_stop_word
FROM (SELECT review_id, text, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS word FROM text_tokens)
WHERE regexp_full_match(word, '\pL+')
