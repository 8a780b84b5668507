WITH s AS (
  SELECT CASE WHEN value <> '' AND regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM page_view_lines
), v AS (
  SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS guid
  FROM s WHERE len(f) = 7 AND length(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 16 AND length(f[2]) > 0
), d AS (
  SELECT DISTINCT guid, TRY_CAST(substr(time, 1, 10) AS DATE) AS day FROM v
  WHERE guid <> '' AND regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(time, 1, 10) AS DATE) IS NOT NULL
), f AS (
  SELECT guid, day, min(day) OVER (PARTITION BY guid) AS first_day FROM d
)
SELECT first_day, date_diff('day', first_day, day)::INT AS days_later, count(*)::BIGINT AS visitors,
       count(*) / (SELECT count(DISTINCT guid) FROM f g WHERE g.first_day = f.first_day)::DOUBLE AS share
FROM f GROUP BY first_day, days_later
