-- uses: parse_votes
SELECT split, asin, count(*) AS review_rows, count(reviewer_id) AS review_count,
       count(DISTINCT reviewer_id) AS unique_reviewers, count(*) FILTER (verified) AS verified_count,
       verified_count / nullif(count(verified), 0) AS verified_share, sum(votes)::DOUBLE / count(*) AS mean_votes,
       max(votes) AS max_votes, count(image) / count(*) AS image_share
FROM reviews JOIN parse_votes USING (review_id)
WHERE asin IS NOT NULL
GROUP BY split, asin
