WITH training AS (
  SELECT DISTINCT ON (r.review_id) r.review_id, r.user_id, r.business_id, r.stars, b.city, b.state
  FROM review_log r JOIN business_catalog b ON r.business_id = b.business_id
  WHERE r.user_id IS NOT NULL AND r.stars IS NOT NULL AND b.city IS NOT NULL AND b.state IS NOT NULL
), c AS (SELECT city, state, business_id, count(*) AS n_ratings FROM training GROUP BY ALL)
SELECT city, state, business_id, CAST(row_number() OVER (PARTITION BY city, state ORDER BY n_ratings DESC, business_id) - 1 AS INTEGER) AS business_index, n_ratings FROM c
