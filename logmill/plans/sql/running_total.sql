WITH t AS (SELECT src_file, line_no, string_split(value, ' ') AS t FROM score_lines),
kv AS (
  SELECT src_file, line_no, t[1] AS key,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS value
  FROM t WHERE len(t) >= 2
), pairs AS (SELECT * FROM kv WHERE value IS NOT NULL)
SELECT src_file, line_no, key, value,
       (sum(value) OVER (PARTITION BY key ORDER BY src_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running
FROM pairs
