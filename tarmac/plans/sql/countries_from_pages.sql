-- Countries read from the first table of each url's latest page fetch.
WITH latest AS (
  SELECT * FROM country_html
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), r AS (
  SELECT page_id,
         regexp_extract_all(regexp_extract_all(html, '(?is)<table\b[^>]*>(.*?)</table>', 1)[1], '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS rws
  FROM latest
), h AS (
  SELECT page_id, list_transform(regexp_extract_all(list_filter(rws, lambda x: regexp_matches(x, '(?i)<th\b'))[1], '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
           lambda c: trim(regexp_replace(replace(replace(replace(replace(replace(replace(
                  regexp_replace(c, '(?s)<[^>]*>', '', 'g'),
                  '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'),
                '[\r\n]+|\s{2,}', ' ', 'g'))) AS header,
         list_filter(rws, lambda x: regexp_matches(x, '(?i)<td\b')) AS data
  FROM r
), d AS (
  SELECT page_id, header, unnest(data) AS rw FROM h
), cells AS (
  SELECT header, list_transform(regexp_extract_all(rw, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
           lambda c: trim(regexp_replace(replace(replace(replace(replace(replace(replace(
                  regexp_replace(c, '(?s)<[^>]*>', '', 'g'),
                  '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'),
                '[\r\n]+|\s{2,}', ' ', 'g'))) AS cl FROM d
), picked AS (
  SELECT CASE WHEN list_position(header, 'COUNTRY') > 0 THEN cl[list_position(header, 'COUNTRY')] END AS country,
         CASE WHEN list_position(header, 'ISO CODES') > 0 THEN cl[list_position(header, 'ISO CODES')] END AS iso
  FROM cells
)
SELECT country,
       CASE WHEN regexp_matches(iso, '^[A-Za-z0-9_]{2}') THEN substr(iso, 1, 2) END AS iso_code_2_digits
FROM picked
