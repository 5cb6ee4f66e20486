-- topic key partition check
SELECT topic, decode(key) AS key, count(DISTINCT "partition") AS partitions, count(*) AS messages
FROM behavior_messages
WHERE key IS NOT NULL
GROUP BY topic, key
HAVING count(DISTINCT "partition") > 1
