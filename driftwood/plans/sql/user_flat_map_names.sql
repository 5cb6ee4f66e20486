-- user flat map names
SELECT name, CAST(i - 1 AS INTEGER) AS piece_no, string_split(name, '#')[i] AS piece
FROM persons, LATERAL (SELECT unnest(range(1, len(string_split(name, '#')) + 1)) AS i)
WHERE age >= 18 AND name IS NOT NULL
