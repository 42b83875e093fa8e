WITH forms AS (
  SELECT request_id, lower(regexp_replace(term, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS term_norm,
         lower(regexp_replace(location, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS location_norm, sort_label
  FROM search_forms
), c AS (
  SELECT location_norm, term_norm, count(*) AS n_forms FROM forms
  WHERE term_norm IS NOT NULL AND term_norm <> '' AND location_norm IS NOT NULL AND location_norm <> ''
  GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY location_norm ORDER BY n_forms DESC, term_norm) AS rank FROM c)
SELECT location_norm, CAST(rank AS INTEGER) AS rank, term_norm, n_forms FROM r WHERE rank <= 5
