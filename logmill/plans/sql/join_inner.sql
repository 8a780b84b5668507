SELECT s.empno, s.name, s.age, s.salary, s.deptno, d.deptname
FROM staff s JOIN dept d ON s.deptno = d.deptno
