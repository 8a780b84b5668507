SELECT d.deptno, d.deptname FROM dept d WHERE d.deptno IN (SELECT deptno FROM staff WHERE deptno IS NOT NULL)
