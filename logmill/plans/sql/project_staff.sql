SELECT empno, name, age + 10 AS age_plus_10, salary FROM staff
