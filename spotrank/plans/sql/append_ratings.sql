WITH posts AS (
  SELECT post_id, received_at,
         CASE WHEN json_valid(b) AND json_type(b) = 'OBJECT' THEN CAST(b AS JSON) END AS j
  FROM (SELECT post_id, received_at, regexp_replace(body, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS b FROM rating_posts)
), typed AS (
  SELECT post_id, received_at, j,
         CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
         CASE WHEN json_type(j, '$.business_id') = 'VARCHAR' THEN json_extract_string(j, '$.business_id') END AS business_id,
         CASE WHEN json_type(j, '$.stars') IS NOT NULL AND json_type(j, '$.stars') <> 'NULL' THEN '$.stars' ELSE '$.rating' END AS sp
  FROM posts
), parsed AS (
  SELECT post_id, received_at, user_id, business_id,
         CASE WHEN json_type(j, sp) IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(j, sp) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(j, sp) AS INTEGER) END AS stars,
         j IS NULL AS malformed
  FROM typed
), checked AS (
  SELECT post_id, received_at, user_id, business_id, stars,
         CASE WHEN malformed THEN 'malformed'
              WHEN user_id IS NULL OR user_id = '' OR business_id IS NULL OR business_id = '' THEN 'missing_id'
              WHEN stars IS NULL OR stars < 1 OR stars > 5 THEN 'bad_stars' END AS reject_reason
  FROM parsed
), accepted AS (
  SELECT DISTINCT ON (post_id) post_id, received_at, user_id, business_id, stars FROM checked WHERE reject_reason IS NULL
)
SELECT 'review' AS source, review_id AS source_id, user_id, business_id, stars FROM review_log
UNION ALL
SELECT 'post' AS source, CAST(post_id AS VARCHAR) AS source_id, user_id, business_id, stars FROM accepted
