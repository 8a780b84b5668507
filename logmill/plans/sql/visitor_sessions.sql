WITH s AS (
  SELECT CASE WHEN value <> '' AND regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM page_view_lines
), v AS (
  SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS guid
  FROM s WHERE len(f) = 7 AND length(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 16 AND length(f[2]) > 0
), t AS (
  SELECT guid, url, time, TRY_CAST(time AS TIMESTAMP) AS ts FROM v
  WHERE guid <> '' AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(time AS TIMESTAMP) IS NOT NULL
), g AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY guid ORDER BY ts) > INTERVAL 30 MINUTE, true) AS fresh FROM t
), n AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY guid ORDER BY ts) AS session_no FROM g
), b AS (
  SELECT guid, session_no, min(time) AS started, max(time) AS ended, count(*) AS views FROM n GROUP BY guid, session_no
)
SELECT b.guid, b.session_no::BIGINT, b.started, b.ended, b.views::BIGINT, min(n.url) FILTER (n.time = b.started), max(n.url) FILTER (n.time = b.ended)
FROM b JOIN n ON b.guid = n.guid AND b.session_no = n.session_no GROUP BY ALL
