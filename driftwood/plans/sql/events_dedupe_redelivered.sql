-- events dedupe redelivered
SELECT key, value, topic, "partition", min("offset") AS "offset", arg_min("timestamp", "offset") AS "timestamp"
FROM behavior_messages
GROUP BY topic, "partition", key, value
