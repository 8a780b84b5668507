SELECT 'reversed' AS reason, ip_start, ip_end, NULL::BIGINT AS other_start FROM ip_ranges WHERE ip_start > ip_end
UNION ALL
SELECT 'bounds', ip_start, ip_end, NULL::BIGINT FROM ip_ranges
WHERE ip_start < 0 OR ip_start > 4294967295 OR ip_end < 0 OR ip_end > 4294967295
UNION ALL
SELECT 'overlap', a.ip_start, a.ip_end, b.ip_start
FROM ip_ranges a JOIN ip_ranges b
  ON (a.ip_start < b.ip_start OR (a.ip_start = b.ip_start AND a.ip_end < b.ip_end)
      OR (a.ip_start = b.ip_start AND a.ip_end = b.ip_end AND a.city < b.city))
 AND greatest(a.ip_start, b.ip_start, 0) <= least(a.ip_end, b.ip_end, 4294967295)
