SELECT r.user_id, r.business_id, r.stars
FROM review_log r JOIN business_catalog b ON b.business_id = r.business_id
WHERE b.city = 'Ashgrove' AND b.state = 'QA'
