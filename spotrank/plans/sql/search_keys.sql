WITH forms AS (
  SELECT request_id, lower(regexp_replace(term, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term_norm,
         lower(regexp_replace(location, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS location_norm, sort_label
  FROM search_forms
), keyed AS (
  SELECT request_id, term_norm, location_norm, sort_key,
         replace(replace(coalesce(term_norm, ''), '%', '%25'), '+', '%2B') || '+' ||
         replace(replace(coalesce(location_norm, ''), '%', '%25'), '+', '%2B') || '+' || sort_key AS search_key
  FROM (SELECT *, CASE sort_label WHEN 'Best Match' THEN 'best_match' WHEN 'Rating' THEN 'rating'
                                  WHEN 'Review Count' THEN 'review_count' END AS sort_key FROM forms)
  WHERE sort_key IS NOT NULL
) SELECT request_id, search_key FROM keyed
