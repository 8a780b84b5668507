WITH t AS (
  SELECT string_split(value, ' ') AS t FROM weblog_raw
), r AS (
  SELECT t[9] AS status, string_split(t[7], '?')[1] AS path, t[4] || ' ' || t[5] AS clock, CASE WHEN regexp_full_match(t[-1], '[0-9]+(\.[0-9]+)?') THEN t[-1]::DOUBLE END AS seconds
  FROM t WHERE len(t) >= 12 AND regexp_full_match(t[9], '[0-9]{3}')
), h AS (
  SELECT *, strftime(try_strptime(clock, '[%d/%b/%Y:%H:%M:%S %z]') AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour FROM r
  WHERE regexp_full_match(clock, '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]')
)
SELECT hour, path, count(*)::BIGINT AS requests, count(*) FILTER (status LIKE '5%')::BIGINT AS errors, quantile_disc(seconds, 0.95) AS p95_seconds
FROM h WHERE hour IS NOT NULL GROUP BY hour, path
