SELECT business_id, reason AS reject_reason FROM (
  SELECT business_id,
         CASE WHEN city IS NULL OR city = '' OR state IS NULL OR state = '' THEN 'missing_location'
              WHEN regexp_matches(city, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') OR regexp_matches(state, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') THEN 'untrimmed_location'
              WHEN zip_code IS NULL OR NOT regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?') THEN 'bad_zip'
              WHEN latitude IS NULL OR longitude IS NULL OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
                   OR (latitude = 0 AND longitude = 0) THEN 'bad_coordinates' END AS reason
  FROM business_catalog
) WHERE reason IS NOT NULL
