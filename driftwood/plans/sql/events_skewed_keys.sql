-- events skewed keys
WITH total AS (SELECT count(*) AS n FROM behavior_messages)
SELECT decode(key) AS key, count(*) AS messages, count(*) / (SELECT n FROM total) AS share,
       count(DISTINCT "partition") AS partitions
FROM behavior_messages
WHERE key IS NOT NULL
GROUP BY key
HAVING count(*) >= 0.01 * (SELECT n FROM total)
