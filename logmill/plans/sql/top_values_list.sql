WITH t AS (SELECT src_file, line_no, string_split(value, ' ') AS t FROM score_lines),
kv AS (
  SELECT t[1] AS key,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS value
  FROM t WHERE len(t) >= 2
)
SELECT key, list_sort(list(value)) AS "values" FROM (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY value DESC) AS r FROM kv WHERE value IS NOT NULL
) WHERE r <= 3 GROUP BY key
