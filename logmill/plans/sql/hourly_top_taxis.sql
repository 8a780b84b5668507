SELECT tid, hour, count, rnk FROM (
  SELECT tid, substr(time, 1, 2) AS hour, count(*)::BIGINT AS count,
         (row_number() OVER (PARTITION BY substr(time, 1, 2) ORDER BY count(*) DESC, tid))::INTEGER AS rnk
  FROM taxi_points GROUP BY tid, substr(time, 1, 2)
) WHERE rnk <= 4
