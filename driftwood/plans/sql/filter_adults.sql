-- filter adults
SELECT name, age FROM persons WHERE age >= 18
