SELECT empno, name, age, deptno, salary FROM (
  SELECT *, row_number() OVER (PARTITION BY deptno ORDER BY salary DESC NULLS LAST, age ASC NULLS LAST, empno) AS r
  FROM staff WHERE deptno IN (1, 2, 3)) WHERE r <= 3
