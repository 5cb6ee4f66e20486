-- events topic archive files
SELECT key, value, topic, "partition", "offset", "timestamp",
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS dt
FROM behavior_messages
