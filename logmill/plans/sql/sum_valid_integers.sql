WITH f AS (
  SELECT string_split(value, ' ')[2] AS field FROM score_lines WHERE len(string_split(value, ' ')) >= 2
)
SELECT coalesce(sum(CASE WHEN regexp_full_match(field, '-?[0-9]+') THEN field::BIGINT END), 0)::BIGINT AS total,
       (count(*) FILTER (WHERE regexp_full_match(field, '-?[0-9]+')))::BIGINT AS valid,
       (count(*) FILTER (WHERE NOT regexp_full_match(field, '-?[0-9]+')))::BIGINT AS invalid,
       coalesce(list_sort(list(DISTINCT field) FILTER (WHERE NOT regexp_full_match(field, '-?[0-9]+'))), []::VARCHAR[]) AS rejects
FROM f
