SELECT symbol, entry_index, entry_date, entry_price, series_bars - 1 - entry_index AS bars_held, last_close,
    printf('%.2f', (last_close - bought_at) * per_point)::DOUBLE AS unrealized_dollars
FROM {{opened_positions}}
LEFT JOIN (
    SELECT symbol, arg_max(close, ts) AS last_close FROM {{latest_bars}} WHERE close IS NOT NULL GROUP BY ALL
) USING (symbol)
WHERE exit_index IS NULL
