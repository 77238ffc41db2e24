-- The last-fetched version of each bar.
SELECT * FROM {{bar_versions}} QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC) = 1
