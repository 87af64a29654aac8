-- uses: term_counts, holdout_split, feature_cells, scaled_features
WITH counts AS (
    SELECT * FROM term_counts JOIN holdout_split USING (asin)
), vocabulary AS (
    SELECT text, term, row_number() OVER (ORDER BY text, term) - 1 AS column_index,
           ln((1 + (SELECT count(*) FROM holdout_split WHERE subset = 'fit')) / (1 + count(*))) + 1 AS idf
    FROM counts
    WHERE subset = 'fit'
    GROUP BY text, term
)
SELECT asin, column_index, text AS block, term AS name,
       term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY asin, text)) AS value
FROM counts JOIN vocabulary USING (text, term)
UNION ALL
SELECT asin, (SELECT count(*) FROM vocabulary) + position - 1, 'numeric', feature, value
FROM scaled_features JOIN feature_cells USING (asin, feature) SEMI JOIN holdout_split USING (asin)
