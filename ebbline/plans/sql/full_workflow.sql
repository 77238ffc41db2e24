WITH source AS (
    SELECT 0 AS variant, * FROM {{import_bar_files}}, {{default_rule}}
    WHERE ts::DATE >= DATE '2000-01-01' AND ts::DATE < DATE '2026-02-15'
), profits AS (SELECT symbol AS run, entry_index, pnl FROM {{source_positions}} WHERE result IS NOT NULL),
sizes AS (
    SELECT symbol, count(ts) AS bars
    FROM (SELECT DISTINCT symbol FROM bar_files) LEFT JOIN source USING (symbol) GROUP BY ALL
)
SELECT symbol, CASE WHEN bars = 0 THEN 'no_data' WHEN run IS NULL THEN 'no_trades' ELSE 'ok' END AS status, bars,
    coalesce(trades, 0) AS trades, coalesce(winners, 0) AS winners,
    win_rate, total_pnl, profit_factor, max_drawdown, sharpe, sortino
FROM sizes LEFT JOIN {{run_figures}} ON run = symbol
