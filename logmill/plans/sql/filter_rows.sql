SELECT empno, name, age, salary, deptno FROM staff WHERE salary > 4000 AND deptno = 2
