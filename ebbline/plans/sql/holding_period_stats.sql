SELECT slot, exit_index - entry_index AS bars_held, count(*) AS trades, count(*) FILTER (pnl > 0) AS winners,
    coalesce(sum(pnl), 0)::DOUBLE AS total_pnl, median(pnl_dollars) AS median_pnl
FROM {{closed_trades}} GROUP BY 1, 2
