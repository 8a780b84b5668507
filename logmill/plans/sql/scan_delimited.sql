SELECT empno, coalesce(name, '') AS name, age, salary, deptno FROM staff
