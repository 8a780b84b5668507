SELECT empno, name, salary,
       CASE WHEN salary <= 4000 THEN '小海贼' WHEN salary > 4000 AND salary < 6000 THEN '一般海贼' ELSE '大海贼' END AS level
FROM staff
