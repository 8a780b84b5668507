SELECT '0' || chr(9) || coalesce(json_extract_string(trim(value, ' ' || chr(9) || chr(13) || chr(10)), '$.date_dt'), 'null')
           || chr(9) || coalesce(json_extract_string(trim(value, ' ' || chr(9) || chr(13) || chr(10)), '$.relater_name'), 'null') AS value
FROM topic_records
WHERE topic = 'relay_in' AND value IS NOT NULL
  AND json_valid(trim(value, ' ' || chr(9) || chr(13) || chr(10)))
  AND json_type(trim(value, ' ' || chr(9) || chr(13) || chr(10))) = 'OBJECT'
