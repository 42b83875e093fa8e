WITH training AS (
  SELECT DISTINCT ON (r.review_id) r.review_id, r.user_id, r.business_id, r.stars, b.city, b.state
  FROM review_log r JOIN business_catalog b ON r.business_id = b.business_id
  WHERE r.user_id IS NOT NULL AND r.stars IS NOT NULL AND b.city IS NOT NULL AND b.state IS NOT NULL
)
SELECT city, state, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses, CAST(avg(stars) AS DOUBLE) AS mean_stars
FROM training GROUP BY city, state
