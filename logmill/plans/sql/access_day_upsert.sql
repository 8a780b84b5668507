SELECT * FROM (
WITH f AS (
  SELECT value AS line, string_split(value, chr(9)) AS f FROM access_lines
), p AS (
  SELECT line, len(f) AS nf, f[1] AS time, f[2] AS url,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS traffic,
         f[4] AS ip,
         CASE WHEN starts_with(f[2], 'http://www.example.com/') THEN substr(f[2], 24) END AS path
  FROM f
), s AS (
  SELECT *, CASE WHEN path IS NULL THEN NULL
                 WHEN path <> '' AND regexp_replace(path, '/+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(path, '/+$', ''), '/') END AS segs
  FROM p
), c AS (
  SELECT *,
         CASE WHEN len(segs) >= 2 THEN segs[1] ELSE '' END AS content_type,
         CASE WHEN len(segs) >= 2 THEN (CASE WHEN regexp_full_match(segs[2], '[+-]?[0-9]+') THEN TRY_CAST(segs[2] AS BIGINT) END)
              ELSE 0 END AS content_id,
         coalesce(len(segs) >= 2 AND (CASE WHEN regexp_full_match(segs[2], '[+-]?[0-9]+') THEN TRY_CAST(segs[2] AS BIGINT) END) IS NULL, false) AS bad_id
  FROM s
), r AS (
  SELECT *, CASE WHEN nf < 4 THEN 'fields' WHEN traffic IS NULL THEN 'traffic' WHEN path IS NULL THEN 'url'
                 WHEN bad_id THEN 'content_id' WHEN length(time) < 10 THEN 'time' END AS reason
  FROM c
), ok AS (
  SELECT *, string_split(ip, '.') AS q FROM r WHERE reason IS NULL
), ipn AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,10}\.[0-9]{1,10}\.[0-9]{1,10}\.[0-9]{1,10}')
                  AND q[1]::BIGINT <= 255 AND q[2]::BIGINT <= 255 AND q[3]::BIGINT <= 255 AND q[4]::BIGINT <= 255
                 THEN q[1]::BIGINT * 16777216 + q[2]::BIGINT * 65536 + q[3]::BIGINT * 256 + q[4]::BIGINT END AS ipnum
  FROM ok
), access AS (
  SELECT url, content_type, content_id, traffic, ip, coalesce(g.city, 'unknown') AS city, time,
         replace(substr(time, 1, 10), '-', '') AS day
  FROM ipn LEFT JOIN ip_ranges g ON ipn.ipnum BETWEEN g.ip_start AND g.ip_end
)
SELECT url, content_type, content_id, traffic, ip, city, time, day FROM access
) WHERE day NOT IN ('20260304', '20260305')
UNION ALL
SELECT * FROM (
WITH t AS (
  SELECT value AS raw, string_split(value, ' ') AS t FROM weblog_raw
), fm AS (
  SELECT raw, len(t) < 12 AS short, t[1] AS ip, t[10] AS traffic_txt, replace(t[12], '"', '') AS url,
         t[4] || ' ' || t[5] AS clock
  FROM t
), tm AS (
  SELECT *, CASE WHEN regexp_full_match(clock, '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]')
                 THEN strftime(try_strptime(clock, '[%d/%b/%Y:%H:%M:%S %z]') AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END AS time
  FROM fm
), f AS (
  SELECT raw AS line, short, time IS NULL AS no_time,
         string_split(concat_ws(chr(9), coalesce(time, ''), url, traffic_txt, ip), chr(9)) AS f
  FROM tm
), p AS (
  SELECT line, short, no_time, len(f) AS nf, f[1] AS time, f[2] AS url,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS traffic,
         f[4] AS ip,
         CASE WHEN starts_with(f[2], 'http://www.example.com/') THEN substr(f[2], 24) END AS path
  FROM f
), s AS (
  SELECT *, CASE WHEN path IS NULL THEN NULL
                 WHEN path <> '' AND regexp_replace(path, '/+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(path, '/+$', ''), '/') END AS segs
  FROM p
), c AS (
  SELECT *,
         CASE WHEN len(segs) >= 2 THEN segs[1] ELSE '' END AS content_type,
         CASE WHEN len(segs) >= 2 THEN (CASE WHEN regexp_full_match(segs[2], '[+-]?[0-9]+') THEN TRY_CAST(segs[2] AS BIGINT) END)
              ELSE 0 END AS content_id,
         coalesce(len(segs) >= 2 AND (CASE WHEN regexp_full_match(segs[2], '[+-]?[0-9]+') THEN TRY_CAST(segs[2] AS BIGINT) END) IS NULL, false) AS bad_id
  FROM s
), r AS (
  SELECT *, CASE WHEN short OR nf < 4 THEN 'fields' WHEN traffic IS NULL THEN 'traffic' WHEN path IS NULL THEN 'url'
                 WHEN bad_id THEN 'content_id' WHEN no_time OR length(time) < 10 THEN 'time' END AS reason
  FROM c
), ok AS (
  SELECT *, string_split(ip, '.') AS q FROM r WHERE reason IS NULL
), ipn AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,10}\.[0-9]{1,10}\.[0-9]{1,10}\.[0-9]{1,10}')
                  AND q[1]::BIGINT <= 255 AND q[2]::BIGINT <= 255 AND q[3]::BIGINT <= 255 AND q[4]::BIGINT <= 255
                 THEN q[1]::BIGINT * 16777216 + q[2]::BIGINT * 65536 + q[3]::BIGINT * 256 + q[4]::BIGINT END AS ipnum
  FROM ok
), access AS (
  SELECT url, content_type, content_id, traffic, ip, coalesce(g.city, 'unknown') AS city, time,
         replace(substr(time, 1, 10), '-', '') AS day
  FROM ipn LEFT JOIN ip_ranges g ON ipn.ipnum BETWEEN g.ip_start AND g.ip_end
)
SELECT url, content_type, content_id, traffic, ip, city, time, day FROM access
) WHERE day IN ('20260304', '20260305')
