WITH s AS (
  SELECT CASE WHEN value <> '' AND regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM page_view_lines
), v AS (
  SELECT substr(f[1], 1, 16) AS minute, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS guid
  FROM s WHERE len(f) = 7 AND length(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 16 AND length(f[2]) > 0
)
SELECT minute, url, guid FROM v
