SELECT tid, lan, len, time, substr(time, 1, 2) AS hour FROM taxi_points
