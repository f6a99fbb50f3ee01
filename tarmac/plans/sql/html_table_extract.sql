-- Every row of the first table of every stored page, cells by header name.
WITH r AS (
  SELECT page_id,
         regexp_extract_all(regexp_extract_all(html, '(?is)<table\b[^>]*>(.*?)</table>', 1)[1], '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS rws
  FROM country_html
), h AS (
  SELECT page_id, list_transform(regexp_extract_all(list_filter(rws, lambda x: regexp_matches(x, '(?i)<th\b'))[1], '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
           lambda c: trim(regexp_replace(replace(replace(replace(replace(replace(replace(
                  regexp_replace(c, '(?s)<[^>]*>', '', 'g'),
                  '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'),
                '[\r\n]+|\s{2,}', ' ', 'g'))) AS header,
         list_filter(rws, lambda x: regexp_matches(x, '(?i)<td\b')) AS data
  FROM r
), d AS (
  SELECT page_id, header, unnest(data) AS rw, unnest(generate_series(1, len(data))) AS row_number FROM h
), cells AS (
  SELECT page_id, row_number, header, list_transform(regexp_extract_all(rw, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
           lambda c: trim(regexp_replace(replace(replace(replace(replace(replace(replace(
                  regexp_replace(c, '(?s)<[^>]*>', '', 'g'),
                  '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'),
                '[\r\n]+|\s{2,}', ' ', 'g'))) AS cl FROM d
)
SELECT page_id, row_number, CASE WHEN list_position(header, 'COUNTRY') > 0 THEN cl[list_position(header, 'COUNTRY')] END AS "COUNTRY", CASE WHEN list_position(header, 'COUNTRY CODE') > 0 THEN cl[list_position(header, 'COUNTRY CODE')] END AS "COUNTRY CODE", CASE WHEN list_position(header, 'ISO CODES') > 0 THEN cl[list_position(header, 'ISO CODES')] END AS "ISO CODES", CASE WHEN list_position(header, 'POPULATION') > 0 THEN cl[list_position(header, 'POPULATION')] END AS "POPULATION", CASE WHEN list_position(header, 'AREA KM2') > 0 THEN cl[list_position(header, 'AREA KM2')] END AS "AREA KM2"
FROM cells
