-- uses: feature_matrix
WITH cells AS (
    SELECT * FROM feature_matrix WHERE label IS NOT NULL AND position <= 14
), moments AS (
    SELECT label AS class, feature, count(*) AS n, avg(value) AS m, greatest(var_samp(value), 1e-9) AS v
    FROM cells
    GROUP BY label, feature
), scores AS (
    SELECT asin, label, class,
           ln(n) - sum(ln(2 * pi() * v) / 2 + pow(value - m, 2) / (2 * v)) AS score,
           ln(n) - sum(ln(2 * pi() * v) / 2 + pow(value - m, 2) / (2 * v * v)) AS squared
    FROM cells JOIN moments USING (feature)
    GROUP BY asin, label, class, n
)
SELECT asin, label, max(score) FILTER (class = 0) AS score_0, max(score) FILTER (class = 1) AS score_1,
       first(class ORDER BY score DESC, class DESC) AS prediction,
       first(class ORDER BY squared DESC, class DESC) AS prediction_squared
FROM scores
GROUP BY asin, label
