-- adult names to topic
SELECT name AS value FROM persons WHERE age >= 18 AND name IS NOT NULL
