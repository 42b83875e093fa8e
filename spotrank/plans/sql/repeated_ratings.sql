SELECT user_id, business_id, count(*) AS n_ratings, CAST(avg(stars) AS DOUBLE) AS mean_stars
FROM (SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars FROM review_log WHERE user_id IS NOT NULL AND stars IS NOT NULL)
GROUP BY user_id, business_id HAVING count(*) >= 2
