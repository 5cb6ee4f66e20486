-- running word count topic
WITH msg AS (
    SELECT topic, "partition", "offset",
           coalesce(try(decode(value)),
                    try(decode(value[1:-2])) || chr(65533),
                    try(decode(value[1:-3])) || chr(65533),
                    try(decode(value[1:-4])) || chr(65533)) AS txt
    FROM text_messages
), split AS (
    SELECT topic, "partition", "offset",
           list_filter(regexp_split_to_array(lower(replace(txt, chr(304), 'i' || chr(775))),
                                             '[^A-Za-z0-9_]+'), lambda x: x <> '') AS words
    FROM msg
    WHERE txt IS NOT NULL
), tokens AS (
    SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS position, words[i] AS word
    FROM split, LATERAL (SELECT unnest(range(1, len(words) + 1)) AS i)
)
SELECT word || ' ' || CAST(row_number() OVER (PARTITION BY word) AS VARCHAR) AS value FROM tokens
