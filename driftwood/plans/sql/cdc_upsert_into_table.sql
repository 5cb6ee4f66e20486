-- cdc upsert into table
WITH bounds AS (
    SELECT min(snapshot_pos) AS s0, max(snapshot_pos) AS s1 FROM table_snapshots
), feed AS (
    SELECT DISTINCT regexp_extract(topic, '[^.]*\.[^.]*$') AS source_table, pos, op, before, after
    FROM change_events
    WHERE pos > (SELECT s0 FROM bounds)
), start_rows AS (
    SELECT source_table, id, {'id': id, 'user_id': user_id, 'item_id': item_id, 'category_id': category_id, 'behavior': behavior, 'ts': ts} AS img
    FROM table_snapshots WHERE snapshot_pos = (SELECT s0 FROM bounds)
), effects AS (
    SELECT source_table, id, (SELECT s0 FROM bounds) AS pos, -1 AS seq, TRUE AS live, img AS row FROM start_rows
    UNION ALL SELECT source_table, before.id, pos, 0, FALSE, NULL FROM feed WHERE op IN ('u', 'd') AND before.id IS NOT NULL
    UNION ALL SELECT source_table, after.id, pos, 1, TRUE, after FROM feed WHERE op IN ('c', 'u', 'r') AND after.id IS NOT NULL
), last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_table, id ORDER BY pos DESC, seq DESC) AS n
        FROM effects)
    WHERE n = 1
), final AS (
    SELECT * FROM last WHERE live
)
SELECT source_table, id, row.user_id AS user_id, row.item_id AS item_id, row.category_id AS category_id, row.behavior AS behavior, row.ts AS ts FROM final
