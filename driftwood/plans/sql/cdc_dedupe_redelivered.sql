-- cdc dedupe redelivered
SELECT topic, pos, op, before, after, commit_ts
FROM (SELECT *, row_number() OVER (PARTITION BY pos) AS n FROM change_events)
WHERE n = 1
