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
), ranked AS (
  SELECT q.request_id, q.count AS k, i.business_id, u.f0 * i.f0 + u.f1 * i.f1 AS score,
         row_number() OVER (PARTITION BY q.request_id ORDER BY u.f0 * i.f0 + u.f1 * i.f1 DESC, i.business_id) AS rank
  FROM rec_requests q
  JOIN users u ON u.city = q.city AND u.state = q.state AND u.user_id = q.user_id
  JOIN items i ON i.city = q.city AND i.state = q.state
  WHERE q.count > 0
), recs AS (SELECT request_id, CAST(rank AS INTEGER) AS rank, business_id, score FROM ranked WHERE rank <= k), stats AS (
  SELECT business_id, count(*) AS review_count, avg(stars) AS rating
  FROM (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM review_log WHERE stars IS NOT NULL)
  GROUP BY business_id
)
SELECT r.request_id, r.rank, r.business_id, b.name, b.image_url, CAST(coalesce(s.review_count, 0) AS BIGINT) AS review_count,
       CAST(s.rating AS DOUBLE) AS rating, b.address1, b.city, b.state, b.zip_code
FROM recs r JOIN business_catalog b ON b.business_id = r.business_id LEFT JOIN stats s ON s.business_id = r.business_id
