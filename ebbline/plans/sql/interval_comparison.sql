WITH source AS (SELECT bar_size AS variant, * FROM {{coarser_bars}}, {{default_rule}}),
profits AS (SELECT [symbol, variant] AS run, entry_index, pnl FROM {{source_positions}} WHERE result IS NOT NULL)
SELECT symbol, bar_size, bars, coalesce(trades, 0) AS trades, coalesce(winners, 0) AS winners,
    coalesce(total_pnl, 0) AS total_pnl, max_drawdown, sharpe
FROM (SELECT symbol, bar_size, count(*) AS bars FROM source GROUP BY ALL)
LEFT JOIN {{run_figures}} ON run = [symbol, bar_size]
