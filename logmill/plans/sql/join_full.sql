SELECT s.empno, s.name, s.age, s.salary, coalesce(s.deptno, d.deptno) AS deptno, d.deptname
FROM staff s FULL JOIN dept d ON s.deptno = d.deptno
