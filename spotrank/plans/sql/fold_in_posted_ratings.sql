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
), training AS (
  SELECT DISTINCT ON (r.review_id) r.review_id, r.user_id, r.business_id, r.stars, b.city, b.state
  FROM review_log r JOIN business_catalog b ON r.business_id = b.business_id
  WHERE r.user_id IS NOT NULL AND r.stars IS NOT NULL AND b.city IS NOT NULL AND b.state IS NOT NULL
), items AS (
  SELECT DISTINCT city, state, business_id,
         CAST(unicode(business_id) % 17 + 1 AS DOUBLE) / 8 AS b0, CAST(unicode(right(business_id, 1)) % 11 AS DOUBLE) / 8 AS b1
  FROM training
), posted AS (
  SELECT i.city, i.state, a.user_id, a.business_id, a.stars FROM accepted a JOIN items i USING (business_id)
), rated AS (
  SELECT city, state, user_id, business_id, stars FROM posted
  UNION ALL
  SELECT city, state, user_id, business_id, stars FROM training SEMI JOIN posted USING (city, state, user_id)
), sums AS (
  SELECT city, state, user_id, count(*) AS n, sum(b0 * b0) + 0.3::DOUBLE * count(*) AS a00, sum(b0 * b1) AS a01,
         sum(b1 * b1) + 0.3::DOUBLE * count(*) AS a11, sum(b0 * stars) AS r0, sum(b1 * stars) AS r1
  FROM rated JOIN items USING (city, state, business_id) GROUP BY ALL
), free AS (
  SELECT *, (r0 * a11 - r1 * a01) / (a00 * a11 - a01 * a01) AS u0, (r1 * a00 - r0 * a01) / (a00 * a11 - a01 * a01) AS u1 FROM sums
), users AS (
  SELECT city, state, user_id, n,
         CASE WHEN u0 >= 0 AND u1 >= 0 THEN u0 WHEN u1 < 0 THEN greatest(r0, 0) / a00 ELSE 0 END AS u0,
         CASE WHEN u0 >= 0 AND u1 >= 0 THEN u1 WHEN u1 < 0 THEN 0 ELSE greatest(r1, 0) / a11 END AS u1
  FROM free
), scored AS (
  SELECT u.city, u.state, u.user_id, i.business_id, round(u.u0 * i.b0 + u.u1 * i.b1, 6) AS score, n
  FROM users u JOIN items i ON i.city = u.city AND i.state = u.state
)
SELECT city, state, user_id, CAST(row_number() OVER w AS INTEGER) AS rank, business_id, score, n AS n_ratings
FROM scored WINDOW w AS (PARTITION BY city, state, user_id ORDER BY score DESC, business_id)
QUALIFY row_number() OVER w <= 10
