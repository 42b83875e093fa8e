WITH usable AS (
  SELECT page_id, search_key, CAST(body AS JSON) AS j FROM search_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.businesses') = 'ARRAY'
), el AS (
  SELECT page_id, search_key, i + 1 AS position, json_extract(j, '$.businesses[' || i || ']') AS e
  FROM (SELECT page_id, search_key, j, unnest(range(CAST(json_array_length(j, '$.businesses') AS BIGINT))) AS i FROM usable)
)
SELECT page_id, search_key, CAST(position AS INTEGER) AS position,
       CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS business_id,
       CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name,
       CASE WHEN json_type(e, '$.image_url') = 'VARCHAR' THEN json_extract_string(e, '$.image_url') END AS image_url,
       CASE WHEN json_type(e, '$.review_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.review_count'), '[+-]?[0-9]+')
                 THEN TRY_CAST(json_extract_string(e, '$.review_count') AS BIGINT)
            WHEN json_type(e, '$.review_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.review_count') AS BIGINT) END AS review_count,
       CASE WHEN json_type(e, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST(json_extract_string(e, '$.rating') AS DOUBLE) AS FLOAT) END AS rating,
       CASE WHEN json_type(e, '$.location') = 'OBJECT' AND json_type(e, '$.location.address1') = 'VARCHAR' THEN json_extract_string(e, '$.location.address1') END AS address1,
       CASE WHEN json_type(e, '$.location') = 'OBJECT' AND json_type(e, '$.location.city') = 'VARCHAR' THEN json_extract_string(e, '$.location.city') END AS city,
       CASE WHEN json_type(e, '$.location') = 'OBJECT' AND json_type(e, '$.location.state') = 'VARCHAR' THEN json_extract_string(e, '$.location.state') END AS state,
       CASE WHEN json_type(e, '$.location') = 'OBJECT' AND json_type(e, '$.location.zip_code') = 'VARCHAR' THEN json_extract_string(e, '$.location.zip_code') END AS zip_code
FROM el
