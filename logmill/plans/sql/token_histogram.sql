SELECT token, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, ',')) AS token FROM word_lines WHERE value IS NOT NULL)
WHERE regexp_replace(token, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
GROUP BY token
