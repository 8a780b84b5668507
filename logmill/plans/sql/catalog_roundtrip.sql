SELECT empno, name, age, salary, deptno FROM staff
