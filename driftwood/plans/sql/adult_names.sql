-- adult names
SELECT name FROM persons WHERE age >= 18
