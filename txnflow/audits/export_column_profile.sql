WITH cells AS (
    SELECT column_name, value, count(*) OVER (PARTITION BY column_name, value) AS n
    FROM export_rows
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, export_name))))
)
SELECT column_name, count(n) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (regexp_matches(value, '^[ \t]|[ \t]$')) AS padded_count,
       count(DISTINCT value) AS distinct_count, CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM (DESCRIBE SELECT * EXCLUDE (row_id, export_name) FROM export_rows)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
