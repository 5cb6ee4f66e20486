-- snapshot feed consistency check
WITH bounds AS (
    SELECT min(snapshot_pos) AS s0, max(snapshot_pos) AS s1 FROM table_snapshots
), feed AS (
    SELECT DISTINCT regexp_extract(topic, '[^.]*\.[^.]*$') AS source_table, pos, op, before, after
    FROM change_events
    WHERE pos > (SELECT s0 FROM bounds)
      AND pos <= (SELECT s1 FROM bounds)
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
, expected AS (
    SELECT source_table, id, {'id': id, 'user_id': user_id, 'item_id': item_id, 'category_id': category_id, 'behavior': behavior, 'ts': ts} AS img FROM table_snapshots WHERE snapshot_pos = (SELECT s1 FROM bounds)
), joined AS (
    SELECT coalesce(f.source_table, e.source_table) AS source_table, coalesce(f.id, e.id) AS id,
           f.row AS got, e.img AS want
    FROM final AS f FULL OUTER JOIN expected AS e ON f.source_table = e.source_table AND f.id = e.id
)
SELECT source_table, id,
       CASE WHEN got IS NULL THEN 'missing' WHEN want IS NULL THEN 'extra' ELSE 'different' END AS issue
FROM joined
WHERE got IS NULL OR want IS NULL OR got.user_id IS DISTINCT FROM want.user_id OR got.item_id IS DISTINCT FROM want.item_id OR got.category_id IS DISTINCT FROM want.category_id OR got.behavior IS DISTINCT FROM want.behavior OR got.ts IS DISTINCT FROM want.ts
