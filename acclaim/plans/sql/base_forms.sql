-- uses: letter_words
WITH words AS (
    SELECT DISTINCT word FROM letter_words
), endings (plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
           ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
), candidates AS (
    SELECT word, word AS candidate FROM words
    UNION ALL
    SELECT word, lemma FROM words JOIN noun_exceptions ON form = word
    UNION ALL
    SELECT word, left(word, length(word) - length(plural)) || singular
    FROM words JOIN endings ON ends_with(word, plural)
    WHERE word NOT IN (SELECT form FROM noun_exceptions)
), shortest AS (
    SELECT word, first(candidate ORDER BY length(candidate), candidate != word, candidate) AS lemma
    FROM candidates
    WHERE candidate IN (SELECT lemma FROM noun_lemmas)
    GROUP BY word
)
SELECT word, coalesce(lemma, word) AS lemma FROM words LEFT JOIN shortest USING (word)
