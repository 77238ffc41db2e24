SELECT symbol, ts, open, high, low, close, file_id
FROM {{download_lines}}
WHERE ts IS NOT NULL AND file_id IN (SELECT file_id FROM {{validate_bar_files}} WHERE status = 'current')
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY line_no DESC) = 1
