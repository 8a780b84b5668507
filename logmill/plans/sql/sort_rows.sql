SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, age ASC NULLS LAST, empno)::BIGINT AS pos,
       empno, name, age, salary, deptno
FROM staff
