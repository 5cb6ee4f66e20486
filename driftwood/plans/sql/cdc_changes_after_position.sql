-- cdc changes after position
WITH feed AS (
    SELECT topic, pos, op, before, after
    FROM (SELECT *, row_number() OVER (PARTITION BY pos) AS n FROM change_events)
    WHERE n = 1
)
SELECT * FROM feed WHERE pos > (SELECT max(snapshot_pos) FROM table_snapshots)
