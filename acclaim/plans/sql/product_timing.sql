WITH times AS (
    SELECT split, asin, min(unix_review_time) AS earliest, max(unix_review_time) - min(unix_review_time) AS span
    FROM reviews
    WHERE asin IS NOT NULL
    GROUP BY split, asin
)
SELECT split, asin, earliest AS first_review_time, span AS review_span,
       10 * (earliest - min(earliest) OVER own) / greatest(max(earliest) OVER own - min(earliest) OVER own, 1)
           AS first_review_scaled,
       10 * (span - min(span) OVER own) / greatest(max(span) OVER own - min(span) OVER own, 1) AS review_span_scaled
FROM times
WINDOW own AS (PARTITION BY split)
