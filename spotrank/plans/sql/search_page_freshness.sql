WITH forms AS (
  SELECT request_id, ts, lower(regexp_replace(term, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term_norm,
         lower(regexp_replace(location, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS location_norm,
         CASE sort_label WHEN 'Best Match' THEN 'best_match' WHEN 'Rating' THEN 'rating' WHEN 'Review Count' THEN 'review_count' END AS sort_key
  FROM search_forms
), keyed AS (
  SELECT request_id, ts, replace(replace(coalesce(term_norm, ''), '%', '%25'), '+', '%2B') || '+' ||
         replace(replace(coalesce(location_norm, ''), '%', '%25'), '+', '%2B') || '+' || sort_key AS search_key
  FROM forms WHERE sort_key IS NOT NULL
), usable AS (
  SELECT page_id, search_key, stored_at FROM search_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.businesses') = 'ARRAY'
)
SELECT k.request_id, k.search_key, p.page_id, CAST((epoch_us(k.ts) - epoch_us(p.stored_at)) / 1000000.0 AS DOUBLE) AS age_seconds
FROM keyed k LEFT JOIN usable p ON p.search_key = k.search_key AND p.stored_at <= k.ts
QUALIFY row_number() OVER (PARTITION BY k.request_id ORDER BY p.stored_at DESC NULLS LAST, p.page_id DESC) = 1
