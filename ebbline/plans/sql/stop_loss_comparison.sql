WITH outcomes AS (
    SELECT asset_class, stop_percent, pnl,
        printf('%.2f', -(entry_price * stop_percent / 100) * per_point)::DECIMAL(18, 2) AS loss_at_stop,
        EXISTS (
            FROM {{latest_bars}} AS bars
            WHERE bars.symbol = trades.symbol AND ts >= entry_date AND ts < exit_date
                AND low <= entry_price - entry_price * stop_percent / 100
        ) AS is_stopped
    FROM {{closed_trades}} AS trades, (VALUES (2), (5), (10)) AS stops(stop_percent)
    WHERE entry_price > 0 AND pnl IS NOT NULL
)
SELECT asset_class, stop_percent, count(*) AS trades, count(*) FILTER (is_stopped) AS stopped,
    count(*) FILTER (is_stopped AND pnl > 0) AS stopped_winners,
    sum(pnl)::DOUBLE AS rule_pnl, sum(if(is_stopped, loss_at_stop, pnl))::DOUBLE AS pnl_with_stop
FROM outcomes GROUP BY 1, 2
