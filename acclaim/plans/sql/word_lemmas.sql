-- uses: letter_words, base_forms
SELECT word, lemma, count(*) AS occurrences
FROM letter_words JOIN base_forms USING (word)
WHERE NOT is_stop_word
GROUP BY word, lemma
