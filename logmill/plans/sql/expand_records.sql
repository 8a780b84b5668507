SELECT id, e.package AS package, e.activetime AS activetime
FROM (SELECT id, unnest(data) AS e FROM app_usage) WHERE e IS NOT NULL
