SELECT empno, name, age, deptno, salary, rnk FROM (
  SELECT *, (row_number() OVER (PARTITION BY deptno ORDER BY salary DESC NULLS LAST, age ASC NULLS LAST, empno))::INTEGER AS rnk
  FROM staff) WHERE rnk <= 5
