-- topic start offsets
WITH starts AS (
    SELECT topic, "partition", min("offset") + 1000 AS start FROM behavior_messages GROUP BY ALL
)
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM behavior_messages AS m JOIN starts AS s USING (topic, "partition")
WHERE m."offset" >= s.start
