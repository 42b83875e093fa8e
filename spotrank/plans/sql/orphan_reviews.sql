SELECT r.business_id, count(*) AS n_rows, count(DISTINCT r.review_id) AS n_reviews
FROM review_log r WHERE NOT EXISTS (SELECT 1 FROM business_catalog b WHERE b.business_id = r.business_id)
GROUP BY r.business_id
