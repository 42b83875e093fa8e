WITH forms AS (
  SELECT request_id, lower(regexp_replace(term, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term_norm,
         lower(regexp_replace(location, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS location_norm, sort_label
  FROM search_forms
), ftok AS (
  SELECT request_id, term_norm, location_norm, sort_label,
         list_distinct(list_transform(regexp_extract_all(coalesce(term_norm, ''), '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS toks
  FROM forms
), btok AS (
  SELECT business_id, lower(city) AS lc, lower(state) AS ls, zip_code,
         list_distinct(list_transform(regexp_extract_all(coalesce(name, ''), '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS nt,
         list_distinct(list_transform(regexp_extract_all(coalesce(categories, ''), '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS ct
  FROM business_catalog
), matches AS (
  SELECT f.request_id, f.term_norm, f.location_norm, f.sort_label, b.business_id,
         CAST(2 * len(list_filter(f.toks, lambda t: list_contains(b.nt, t))) + len(list_filter(f.toks, lambda t: list_contains(b.ct, t))) AS INTEGER) AS relevance
  FROM ftok f JOIN btok b
    ON f.location_norm IS NOT NULL AND f.location_norm <> ''
   AND (f.location_norm = b.lc OR f.location_norm = b.ls OR f.location_norm = b.lc || ', ' || b.ls OR f.location_norm = b.zip_code)
  WHERE list_has_all(list_concat(b.nt, b.ct), f.toks)
), keyed AS (
  SELECT request_id, term_norm, location_norm, sort_key,
         replace(replace(coalesce(term_norm, ''), '%', '%25'), '+', '%2B') || '+' ||
         replace(replace(coalesce(location_norm, ''), '%', '%25'), '+', '%2B') || '+' || sort_key AS search_key
  FROM (SELECT *, CASE sort_label WHEN 'Best Match' THEN 'best_match' WHEN 'Rating' THEN 'rating'
                                  WHEN 'Review Count' THEN 'review_count' END AS sort_key FROM forms)
  WHERE sort_key IS NOT NULL
), stats AS (
  SELECT business_id, count(*) AS review_count, avg(stars) AS rating
  FROM (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM review_log WHERE stars IS NOT NULL)
  GROUP BY business_id
), usable AS (
  SELECT page_id, search_key, stored_at, CAST(body AS JSON) AS j
  FROM search_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.businesses') = 'ARRAY'
), latest AS (
  SELECT DISTINCT ON (search_key) search_key, page_id, j
  FROM usable ORDER BY search_key, stored_at DESC, page_id DESC
), latest_el AS (
  SELECT search_key, page_id, i + 1 AS rank,
         CASE WHEN json_type(j, '$.businesses[' || i || '].id') = 'VARCHAR' THEN json_extract_string(j, '$.businesses[' || i || '].id') END AS business_id
  FROM (SELECT search_key, page_id, j, unnest(range(CAST(json_array_length(j, '$.businesses') AS BIGINT))) AS i FROM latest)
), stored_ids AS (
  SELECT l.search_key, coalesce((SELECT list(e.business_id ORDER BY e.rank) FROM latest_el e WHERE e.search_key = l.search_key), CAST([] AS VARCHAR[])) AS ids
  FROM latest l
), kq AS (SELECT DISTINCT search_key, coalesce(term_norm, '') AS tq, location_norm, sort_key FROM keyed),
mq AS (SELECT DISTINCT coalesce(term_norm, '') AS tq, location_norm, business_id, relevance FROM matches),
ranked_all AS (
  SELECT kq.search_key, mq.business_id,
         row_number() OVER (PARTITION BY kq.search_key ORDER BY
             CASE WHEN kq.sort_key = 'best_match' THEN mq.relevance END DESC NULLS LAST,
             CASE WHEN kq.sort_key = 'rating' THEN s.rating END DESC NULLS LAST,
             coalesce(s.review_count, 0) DESC, mq.business_id) AS rank
  FROM kq JOIN mq ON mq.tq = kq.tq AND mq.location_norm = kq.location_norm
  LEFT JOIN stats s ON s.business_id = mq.business_id
), top AS (SELECT * FROM ranked_all WHERE rank <= 20),
topids AS (
  SELECT kq.search_key, coalesce((SELECT list(t.business_id ORDER BY t.rank) FROM top t WHERE t.search_key = kq.search_key), CAST([] AS VARCHAR[])) AS ids
  FROM (SELECT DISTINCT search_key FROM kq) kq
), answers AS (
  SELECT search_key, CAST(rank AS INTEGER) AS rank, business_id, 'stored' AS source FROM latest_el
  UNION ALL
  SELECT t.search_key, CAST(t.rank AS INTEGER), t.business_id, 'computed' FROM top t
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.search_key = t.search_key)
)
SELECT k.request_id, k.search_key, a.rank, a.business_id, a.source FROM keyed k JOIN answers a ON a.search_key = k.search_key
