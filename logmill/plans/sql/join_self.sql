SELECT a.empno, a.name AS name_a, b.name AS name_b FROM staff a JOIN staff b ON a.empno = b.empno
