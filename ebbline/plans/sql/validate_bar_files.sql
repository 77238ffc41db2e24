WITH counted AS (
    SELECT file_id, count(*) AS data_lines, count(ts) AS good_lines, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {{download_lines}} GROUP BY ALL
), checked AS (
    SELECT *, concat_ws(',', if(high_at IS NULL, 'High', NULL), if(low_at IS NULL, 'Low', NULL),
                        if(close_at IS NULL, 'Close', NULL), if(open_at IS NULL, 'Open', NULL)) AS missing_columns,
        CASE WHEN data_lines IS NULL THEN 'empty' WHEN missing_columns <> '' THEN 'missing_column'
             WHEN good_lines = 0 THEN 'no_good_lines' END AS fault
    FROM {{download_headers}} LEFT JOIN counted USING (file_id)
)
SELECT file_id, symbol, coalesce(fault, if(row_number() OVER newest = 1, 'current', 'superseded')) AS status,
    missing_columns, coalesce(data_lines, 0) AS data_lines, coalesce(good_lines, 0) AS good_lines, first_ts, last_ts
FROM checked
WINDOW newest AS (PARTITION BY symbol, fault ORDER BY fetched_at DESC, file_id DESC)
