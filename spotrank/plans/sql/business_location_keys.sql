SELECT DISTINCT business_id, k AS location_key FROM (
  SELECT business_id, lower(city) AS k FROM business_catalog
  UNION ALL SELECT business_id, lower(state) FROM business_catalog
  UNION ALL SELECT business_id, lower(city) || ', ' || lower(state) FROM business_catalog
  UNION ALL SELECT business_id, zip_code FROM business_catalog
) WHERE k IS NOT NULL
