SELECT id, e.package AS package FROM (SELECT id, unnest(data) AS e FROM app_usage)
