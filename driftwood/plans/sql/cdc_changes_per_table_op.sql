-- cdc changes per table op
SELECT regexp_extract(topic, '[^.]*\.[^.]*$') AS source_table, op, count(DISTINCT pos) AS events FROM change_events GROUP BY ALL
