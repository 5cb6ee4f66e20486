-- topic partition offset ranges
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM behavior_messages
GROUP BY topic, "partition"
