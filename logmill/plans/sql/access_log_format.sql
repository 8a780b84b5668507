WITH t AS (SELECT string_split(value, ' ') AS t FROM weblog_raw)
SELECT CASE WHEN regexp_full_match(t[4] || ' ' || t[5], '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]')
            THEN strftime(try_strptime(t[4] || ' ' || t[5], '[%d/%b/%Y:%H:%M:%S %z]') AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END AS time,
       replace(t[12], '"', '') AS url, t[10] AS traffic, t[1] AS ip
FROM t WHERE len(t) >= 12
