-- people from records
SELECT name, age FROM persons
