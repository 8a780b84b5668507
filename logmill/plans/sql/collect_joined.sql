SELECT deptno, coalesce(string_agg(s::VARCHAR, ',' ORDER BY s), '') AS salaries
FROM (SELECT DISTINCT deptno, salary AS s FROM staff) GROUP BY deptno
