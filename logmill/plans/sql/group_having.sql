SELECT deptno, avg(salary) AS avg_sal FROM staff GROUP BY deptno HAVING avg(salary) > 2000
