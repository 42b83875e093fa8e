WITH stats AS (
  SELECT business_id, count(*) AS review_count, avg(stars) AS rating
  FROM (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM review_log WHERE stars IS NOT NULL)
  GROUP BY business_id
)
SELECT b.business_id,
       {'id': b.business_id, 'name': b.name, 'image_url': b.image_url,
        'review_count': CAST(coalesce(s.review_count, 0) AS BIGINT), 'rating': CAST(s.rating AS FLOAT),
        'location': {'address1': b.address1, 'city': b.city, 'state': b.state, 'zip_code': b.zip_code}} AS record
FROM business_catalog b LEFT JOIN stats s ON s.business_id = b.business_id
