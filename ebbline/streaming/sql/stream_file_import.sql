WITH stored AS (
    SELECT symbol, file_id, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {{import_bar_files}} GROUP BY ALL
), received AS (
    SELECT symbol, count(*) AS files, count(*) FILTER (status NOT IN ('current', 'superseded')) AS rejected
    FROM {{validate_bar_files}} GROUP BY ALL
)
SELECT symbol, files, rejected, file_id, coalesce(bars, 0) AS bars, first_ts, last_ts
FROM received LEFT JOIN stored USING (symbol)
