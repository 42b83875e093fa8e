WITH named AS (
  SELECT business_id, city, state, latitude AS lat, longitude AS lon,
         nullif(lower(regexp_replace(city, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS c,
         nullif(lower(regexp_replace(state, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS s,
         coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0), false) AS usable
  FROM business_catalog
), usual AS (
  SELECT c, s, city AS new_city, state AS new_state FROM named WHERE c IS NOT NULL AND s IS NOT NULL GROUP BY c, s, city, state
  QUALIFY row_number() OVER (PARTITION BY c, s ORDER BY count(*) DESC, city, state) = 1
), located AS (
  SELECT * FROM named JOIN usual USING (c, s)
), pairs AS (
  SELECT n.business_id, l.new_city, l.new_state, l.business_id AS near_id,
         round(2 * 6371000.0 * asin(sqrt(least(1.0,
           pow(sin((radians(l.lat) - radians(n.lat)) / 2), 2)
           + cos(radians(n.lat)) * cos(radians(l.lat)) * pow(sin((radians(l.lon) - radians(n.lon)) / 2), 2))))) AS metres
  FROM named n JOIN located l ON n.usable AND l.usable AND abs(l.lat - n.lat) <= 0.5
   AND (n.c IS NULL OR n.c = l.c) AND (n.s IS NULL OR n.s = l.s)
  WHERE n.c IS NULL OR n.s IS NULL
), nearest AS (
  SELECT * FROM pairs WHERE metres <= 50000 QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY metres, near_id) = 1
)
SELECT business_id, new_city AS city, new_state AS state,
       CASE WHEN city = new_city AND state = new_state THEN 'kept' ELSE 'respelled' END AS source
FROM located
UNION ALL
SELECT n.business_id, coalesce(x.new_city, n.city), coalesce(x.new_state, n.state),
       CASE WHEN x.business_id IS NULL THEN 'none' ELSE 'nearest' END
FROM named n LEFT JOIN nearest x USING (business_id) WHERE n.c IS NULL OR n.s IS NULL
