-- publish rows as json
SELECT to_json({'name': name, 'age': age}) AS value FROM persons
