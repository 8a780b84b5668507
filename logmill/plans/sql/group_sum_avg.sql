SELECT deptno, sum(salary::DECIMAL(38, 10))::DOUBLE AS sum_salary, avg(salary) AS avg_salary,
       CASE WHEN deptno IS NULL THEN NULL WHEN deptno = 1 THEN '第一战力' WHEN deptno = 2 THEN '第二战力'
            WHEN deptno = 3 THEN '打酱油' WHEN deptno = 4 THEN '宠物' ELSE '菜鸡' END AS level
FROM staff GROUP BY deptno
