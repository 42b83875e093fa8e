SELECT DISTINCT business_id, 'name' AS field, lower(t) AS token
FROM business_catalog, unnest(regexp_extract_all(coalesce(name, ''), '[\p{L}\p{Nd}]+')) AS u(t)
UNION
SELECT DISTINCT business_id, 'category' AS field, lower(t) AS token
FROM business_catalog, unnest(regexp_extract_all(coalesce(categories, ''), '[\p{L}\p{Nd}]+')) AS u(t)
