SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(CASE WHEN value <> '' AND regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word FROM word_lines WHERE value IS NOT NULL)
GROUP BY word
