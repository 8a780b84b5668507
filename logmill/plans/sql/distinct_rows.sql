SELECT DISTINCT tid, lan, len, time FROM taxi_points
