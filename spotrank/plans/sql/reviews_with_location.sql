SELECT r.review_id, r.user_id, r.business_id, r.stars, b.city, b.state
FROM review_log r JOIN business_catalog b ON b.business_id = r.business_id
