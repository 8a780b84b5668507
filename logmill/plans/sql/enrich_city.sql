WITH f AS (SELECT string_split(value, chr(9)) AS f FROM access_lines),
i AS (SELECT f[4] AS ip, string_split(f[4], '.') AS q FROM f WHERE len(f) >= 4),
n AS (
  SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,10}\.[0-9]{1,10}\.[0-9]{1,10}\.[0-9]{1,10}')
                   AND q[1]::BIGINT <= 255 AND q[2]::BIGINT <= 255 AND q[3]::BIGINT <= 255 AND q[4]::BIGINT <= 255
                  THEN q[1]::BIGINT * 16777216 + q[2]::BIGINT * 65536 + q[3]::BIGINT * 256 + q[4]::BIGINT END AS ipnum
  FROM i
)
SELECT ip, coalesce(g.city, 'unknown') AS city FROM n LEFT JOIN ip_ranges g ON n.ipnum BETWEEN g.ip_start AND g.ip_end
