WITH s AS (
  SELECT CASE WHEN value <> '' AND regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM page_view_lines
), v AS (
  SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS guid
  FROM s WHERE len(f) = 7 AND length(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 16 AND length(f[2]) > 0
), p AS (
  SELECT guid, string_split(regexp_replace(substr(url, 24), '/+$', ''), '/') AS segs FROM v WHERE guid <> '' AND starts_with(url, 'http://www.example.com/')
), o AS (
  SELECT DISTINCT guid, TRY_CAST(segs[2] AS BIGINT) AS id FROM p
  WHERE len(segs) >= 2 AND segs[1] = 'video' AND regexp_full_match(segs[2], '[+-]?[0-9]+') AND TRY_CAST(segs[2] AS BIGINT) IS NOT NULL
), c AS (
  SELECT a.id AS content_id, b.id AS related_id, count(*)::BIGINT AS shared FROM o a JOIN o b ON a.guid = b.guid AND a.id <> b.id GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY shared DESC, related_id)::INT AS rnk FROM c QUALIFY rnk <= 5
