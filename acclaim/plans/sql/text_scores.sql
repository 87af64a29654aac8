-- uses: letter_words, base_forms
-- The scores of texts that have words. Text 'unfiltered' is the review with its stop words.
WITH words AS (
    SELECT review_id, text, place, word FROM letter_words WHERE NOT is_stop_word
    UNION ALL
    SELECT review_id, 'unfiltered', place, word FROM letter_words WHERE text = 'review'
), roles AS (
    SELECT review_id, text, place,
           CASE WHEN kind IN ('booster', 'dampener') THEN NULL ELSE valence END AS v0,
           CASE WHEN valence IS NULL THEN coalesce(kind, CASE WHEN lemma = 'least' THEN 'least' END) END AS role
    FROM words
    JOIN base_forms USING (word)
    LEFT JOIN sentiment_lexicon ON sentiment_lexicon.word = lemma
    LEFT JOIN sentiment_modifiers ON sentiment_modifiers.word = lemma
    WHERE length(lemma) > 1
), contexts AS (
    SELECT *, lag(role, 1) OVER earlier AS role1, lag(role, 2) OVER earlier AS role2, lag(role, 3) OVER earlier AS role3
    FROM roles
    WINDOW earlier AS (PARTITION BY review_id, text ORDER BY place)
), valued AS (
    SELECT review_id, text,
           if(role1 IN ('negator', 'least'), v0 * -0.74e0,
              v0 + if(v0 < 0, -1, 1) * CASE role1 WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END
                   * 0.293e0) AS v1,
           if(role2 = 'negator', v1 * -0.74e0,
              v1 + if(v1 < 0, -1, 1) * CASE role2 WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END
                   * 0.293e0 * 0.95e0) AS v2,
           if(role3 = 'negator', v2 * -0.74e0,
              v2 + if(v2 < 0, -1, 1) * CASE role3 WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END
                   * 0.293e0 * 0.9e0) AS v3,
           coalesce(v3, 0) AS v
    FROM contexts
), sums AS (
    SELECT review_id, text, sum(v) AS total, sum(if(v > 0, v + 1, 0)) AS positive, sum(if(v < 0, 1 - v, 0)) AS negative,
           count(*) FILTER (v = 0) AS neutral
    FROM valued
    GROUP BY review_id, text
)
SELECT review_id, text,
       round_even(total / sqrt(total * total + 15) * 10000, 0)::BIGINT / 10000 AS compound,
       round_even(positive / (positive + negative + neutral) * 1000, 0) / 1000 AS pos,
       round_even(negative / (positive + negative + neutral) * 1000, 0) / 1000 AS neg
FROM sums
