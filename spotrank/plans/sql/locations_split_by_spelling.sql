WITH training AS (
  SELECT DISTINCT ON (r.review_id) r.review_id, b.city, b.state
  FROM review_log r JOIN business_catalog b ON r.business_id = b.business_id
  WHERE r.user_id IS NOT NULL AND r.stars IS NOT NULL AND b.city IS NOT NULL AND b.state IS NOT NULL
), spelt AS (
  SELECT city, state,
         lower(regexp_replace(city, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS city_norm,
         lower(regexp_replace(state, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS state_norm,
         count(DISTINCT business_id) AS n_businesses
  FROM business_catalog WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY city, state
)
SELECT city, state, city_norm, state_norm, n_businesses,
       (SELECT count(*) FROM training t WHERE t.city = s.city AND t.state = s.state) AS n_rows
FROM spelt s
QUALIFY count(*) OVER (PARTITION BY city_norm, state_norm) > 1
