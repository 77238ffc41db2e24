WITH profits AS (SELECT [asset_class, symbol] AS run, entry_index, pnl FROM {{closed_trades}} WHERE pnl IS NOT NULL)
SELECT run[1] AS asset_class,
    (row_number() OVER (PARTITION BY run[1] ORDER BY -round(sharpe, 6), run[2]))::INT AS place,
    run[2] AS symbol, trades, total_pnl, sharpe
FROM {{run_figures}} WHERE trades >= 20
QUALIFY place <= 10
