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
), stats AS (
  SELECT business_id, count(*) AS review_count, avg(stars) AS rating
  FROM (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM review_log WHERE stars IS NOT NULL)
  GROUP BY business_id
), r AS (
  SELECT m.request_id, m.business_id, m.relevance, CAST(coalesce(s.review_count, 0) AS BIGINT) AS review_count,
         row_number() OVER (PARTITION BY m.request_id ORDER BY m.relevance DESC, coalesce(s.review_count, 0) DESC, m.business_id) AS rank
  FROM matches m LEFT JOIN stats s ON s.business_id = m.business_id
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, business_id, relevance, review_count FROM r WHERE rank <= 20
