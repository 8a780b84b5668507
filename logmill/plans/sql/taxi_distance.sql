WITH p AS (
  SELECT tid, time, lan::DOUBLE AS lat, len::DOUBLE AS lon FROM taxi_points
  WHERE regexp_full_match(time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]') AND regexp_full_match(lan, '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(len, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(lan AS DOUBLE) BETWEEN -90 AND 90 AND TRY_CAST(len AS DOUBLE) BETWEEN -180 AND 180
), n AS (
  SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0 FROM p WINDOW w AS (PARTITION BY tid ORDER BY time, lat, lon)
)
SELECT tid, count(*)::BIGINT AS points,
       sum(CASE WHEN lat0 IS NULL THEN 0 ELSE 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(lat - lat0) / 2), 2) + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) END) AS km
FROM n GROUP BY tid
