SELECT fix_id, user_id, reason AS reject_reason FROM (
  SELECT fix_id, user_id,
         CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null_coordinates'
              WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
              WHEN latitude = 0 AND longitude = 0 THEN 'zero_point' END AS reason
  FROM (SELECT DISTINCT ON (fix_id) * FROM location_fixes)
) WHERE reason IS NOT NULL
