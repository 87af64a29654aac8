-- The tokens of each review's two texts. DuckDB's lower() lacks the rules for the dotted I and the final sigma.
WITH texts AS (
    SELECT review_id, 'review' AS text, coalesce(review_text, '') AS content FROM reviews
    UNION ALL
    SELECT review_id, 'summary', coalesce(summary, '') FROM reviews
), lowered AS (
    SELECT review_id, text,
           lower(regexp_replace(replace(content, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS content
    FROM texts
), spaced AS (
    SELECT review_id, text,
           regexp_replace(regexp_replace(content, '[\t-\r\x{85}\pZ]', ' ', 'g'),
                          '--|\.{2,}|[;@#$%&?!*()\[\]{}<>"`«»“”‘’„]', ' \0 ', 'g') AS content
    FROM lowered
)
SELECT review_id, text,
       flatten(list_transform(regexp_extract_all(content, '(?:[^ ,:]|[,:][0-9])+|[,:]'), lambda piece:
           CASE WHEN piece LIKE '..%' THEN [piece]
                ELSE regexp_extract_all(
                    regexp_replace(piece, '^(.+?)(''ll|''re|''ve|n''t)?(''s|''m|''d|'')?(\.)?$', '\1 \2 \3 \4'),
                    '[^ ]+')
           END)) AS tokens
FROM spaced
