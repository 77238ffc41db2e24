WITH firsts AS (SELECT symbol, ts, arg_min(price, tick_id) AS price FROM {{valid_ticks}} GROUP BY ALL), orders AS (
    SELECT *, entry_date + to_seconds(delay_seconds) AS buy_at, exit_date + to_seconds(delay_seconds) AS sell_at
    FROM {{minute_trades}}, (VALUES (1), (10), (60)) AS delays(delay_seconds)
)
SELECT orders.symbol, entry_index, delay_seconds, buy.price AS entry_fill, sell.price AS exit_fill, pnl_dollars,
    printf('%.2f', (sell.price - buy.price) * per_point)::DOUBLE AS delayed_pnl
FROM orders
ASOF LEFT JOIN firsts AS buy ON orders.symbol = buy.symbol AND buy_at <= buy.ts
ASOF LEFT JOIN firsts AS sell ON orders.symbol = sell.symbol AND sell_at <= sell.ts
