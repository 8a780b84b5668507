SELECT (row_number() OVER (ORDER BY salary DESC NULLS LAST, empno))::INTEGER AS rank, empno, name, age, salary, deptno
FROM staff ORDER BY salary DESC NULLS LAST, empno LIMIT 10
