SELECT empno, name, age, salary, deptno FROM staff WHERE name IS NOT NULL AND name <> '' AND name <> 'null'
