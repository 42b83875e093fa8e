WITH training AS (
  SELECT DISTINCT ON (r.review_id) r.review_id, r.user_id, r.business_id, r.stars, b.city, b.state
  FROM review_log r JOIN business_catalog b ON r.business_id = b.business_id
  WHERE r.user_id IS NOT NULL AND r.stars IS NOT NULL AND b.city IS NOT NULL AND b.state IS NOT NULL
), users AS (
  SELECT DISTINCT city, state, user_id,
         CAST(unicode(user_id) % 13 + 1 AS DOUBLE) / 8 AS f0, CAST(unicode(right(user_id, 1)) % 7 AS DOUBLE) / 8 AS f1
  FROM training
), items AS (
  SELECT DISTINCT city, state, business_id,
         CAST(unicode(business_id) % 17 + 1 AS DOUBLE) / 8 AS f0, CAST(unicode(right(business_id, 1)) % 11 AS DOUBLE) / 8 AS f1
  FROM training
), s AS (
  SELECT u.city, u.state, u.user_id, i.business_id, u.f0 * i.f0 + u.f1 * i.f1 AS score,
         row_number() OVER (PARTITION BY u.city, u.state, u.user_id ORDER BY u.f0 * i.f0 + u.f1 * i.f1 DESC, i.business_id) AS rank
  FROM users u JOIN items i ON i.city = u.city AND i.state = u.state
)
SELECT city, state, user_id, CAST(rank AS INTEGER) AS rank, business_id, score FROM s WHERE rank <= 10
