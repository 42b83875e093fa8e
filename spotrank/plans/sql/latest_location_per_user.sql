WITH fixes AS (
  SELECT fix_id, user_id, ts, latitude AS lat, longitude AS lon FROM (SELECT DISTINCT ON (fix_id) * FROM location_fixes)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), vfix AS (SELECT * FROM fixes WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
places AS (
  SELECT business_id, city, state, latitude AS plat, longitude AS plon FROM business_catalog
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0) AND city IS NOT NULL AND state IS NOT NULL
), dist AS (
  SELECT f.fix_id, f.user_id, f.ts, p.business_id, p.city, p.state,
         round(2 * 6371000.0 * asin(sqrt(least(1.0,
           pow(sin((radians(p.plat) - radians(f.lat)) / 2), 2)
           + cos(radians(f.lat)) * cos(radians(p.plat)) * pow(sin((radians(p.plon) - radians(f.lon)) / 2), 2))))) AS distance_m
  FROM vfix f JOIN places p ON abs(p.plat - f.lat) <= 0.5
), resolved AS (
  SELECT fix_id, user_id, ts, city, state, business_id, distance_m
  FROM (SELECT *, row_number() OVER (PARTITION BY fix_id ORDER BY distance_m, business_id) AS rn FROM dist WHERE distance_m <= 50000)
  WHERE rn = 1
)
SELECT user_id, fix_id, ts, city, state FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, fix_id DESC) AS rn FROM resolved
) WHERE rn = 1
