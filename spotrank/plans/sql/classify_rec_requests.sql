WITH training AS (
  SELECT DISTINCT ON (r.review_id) r.review_id, r.user_id, r.business_id, r.stars, b.city, b.state
  FROM review_log r JOIN business_catalog b ON r.business_id = b.business_id
  WHERE r.user_id IS NOT NULL AND r.stars IS NOT NULL AND b.city IS NOT NULL AND b.state IS NOT NULL
), loc AS (SELECT city, state, count(DISTINCT business_id) AS n FROM training GROUP BY ALL),
usr AS (SELECT DISTINCT city, state, user_id FROM training)
SELECT q.request_id,
       CASE WHEN q.count <= 0 THEN 'bad_count' WHEN l.n IS NULL THEN 'unknown_location'
            WHEN u.user_id IS NULL THEN 'unknown_user' ELSE 'ok' END AS status,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_candidates
FROM rec_requests q
LEFT JOIN loc l ON q.city = l.city AND q.state = l.state
LEFT JOIN usr u ON u.city = q.city AND u.state = q.state AND u.user_id = q.user_id
