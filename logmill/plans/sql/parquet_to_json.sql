SELECT name, salary FROM staff
