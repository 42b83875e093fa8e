WITH stats AS (
  SELECT business_id, count(*) AS review_count, avg(stars) AS rating
  FROM (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM review_log WHERE stars IS NOT NULL)
  GROUP BY business_id
)
SELECT b.business_id, b.name, b.city, b.state, b.zip_code, CAST(coalesce(s.review_count, 0) AS BIGINT) AS review_count, CAST(s.rating AS DOUBLE) AS rating
FROM business_catalog b LEFT JOIN stats s ON s.business_id = b.business_id
