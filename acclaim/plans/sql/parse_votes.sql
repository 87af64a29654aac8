WITH spellings AS (
    SELECT vote AS spelling FROM reviews UNION SELECT replace(vote, ',', '') FROM reviews
), numbers AS (
    SELECT spelling,
           regexp_extract(spelling, '^[\t-\r ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r ]*$', 1)
               AS digits,
           try_cast(trunc(try_cast(digits AS DECIMAL(38, 18))) AS BIGINT) AS number
    FROM spellings
)
SELECT review_id, coalesce(plain.number, 0) AS votes, coalesce(lenient.number, 0) AS votes_with_commas,
       image IS NOT NULL AS has_image
FROM reviews
LEFT JOIN numbers plain ON plain.spelling = vote
LEFT JOIN numbers lenient ON lenient.spelling = replace(vote, ',', '')
