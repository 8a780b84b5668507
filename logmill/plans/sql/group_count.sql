SELECT deptno, count(*)::BIGINT AS count FROM staff GROUP BY deptno
