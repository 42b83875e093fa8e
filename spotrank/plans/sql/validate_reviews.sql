WITH known AS (SELECT DISTINCT business_id FROM business_catalog)
SELECT r.review_id, r.user_id, r.business_id,
       CASE WHEN r.user_id IS NULL THEN 'null_user' WHEN r.stars IS NULL THEN 'null_stars'
            WHEN r.stars < 1 OR r.stars > 5 THEN 'stars_out_of_range'
            WHEN k.business_id IS NULL THEN 'unknown_business' END AS reject_reason
FROM review_log r LEFT JOIN known k ON k.business_id = r.business_id
