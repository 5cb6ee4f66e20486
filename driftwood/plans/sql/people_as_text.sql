-- people as text
SELECT 'Person{name=''' || coalesce(name, 'null') || ''', age=' || coalesce(CAST(age AS VARCHAR), 'null') || '}' AS line FROM persons
