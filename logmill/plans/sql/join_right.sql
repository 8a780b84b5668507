SELECT s.empno, s.name, s.age, s.salary, d.deptno, d.deptname
FROM staff s RIGHT JOIN dept d ON s.deptno = d.deptno
