-- cdc event json text
WITH bounds AS (
    SELECT min(snapshot_pos) AS s0, max(snapshot_pos) AS s1 FROM table_snapshots
), feed AS (
    SELECT topic, pos, op, before, after
    FROM (SELECT *, row_number() OVER (PARTITION BY pos) AS n FROM change_events)
    WHERE n = 1
), captured AS (
    SELECT 'binlog01.' || source_table AS topic, CAST(0 AS BIGINT) AS pos, 'r' AS op,
           CAST(NULL AS STRUCT(id BIGINT, user_id VARCHAR, item_id VARCHAR, category_id VARCHAR, behavior VARCHAR, ts VARCHAR)) AS before, {'id': id, 'user_id': user_id, 'item_id': item_id, 'category_id': category_id, 'behavior': behavior, 'ts': ts} AS after
    FROM table_snapshots WHERE snapshot_pos = (SELECT s0 FROM bounds)
    UNION ALL
    SELECT topic, pos, op, before, after FROM feed WHERE pos > (SELECT s0 FROM bounds)
)
SELECT to_json({'topic': topic, 'pos': pos, 'op': op, 'before': before, 'after': after}) AS value FROM captured
