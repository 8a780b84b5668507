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
)
SELECT coalesce(reason, 'accepted') AS outcome, count(*)::BIGINT AS lines FROM r GROUP BY 1
