WITH w AS (
  SELECT topic, partition, "offset", ts, unnest(CASE WHEN value <> '' AND regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
  FROM topic_records WHERE topic = 'words_in' AND value IS NOT NULL
)
SELECT to_timestamp(floor(epoch(ts) / 5) * 5) AT TIME ZONE 'UTC' AS batch_start, word, count(*)::BIGINT AS count
FROM w GROUP BY 1, 2
