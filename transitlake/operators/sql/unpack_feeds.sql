-- One row per archive member with its base name and target table.
WITH m AS (
  SELECT feed_id, generate_subscripts(members, 1) - 1 AS position,
         unnest(members) AS file_name, unnest(member_bytes) AS size_bytes
  FROM feeds
), b AS (
  SELECT *, regexp_extract(file_name, '([^/]*)$', 1) AS base_name FROM m
)
SELECT feed_id, CAST(position AS INTEGER) AS position, file_name, CAST(size_bytes AS BIGINT) AS size_bytes,
       base_name,
       CASE WHEN suffix(base_name, '.txt') AND NOT starts_with(base_name, '.')
            THEN substr(base_name, 1, length(base_name) - 4) END AS table_name
FROM b
