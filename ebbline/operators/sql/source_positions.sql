-- Every position opened on `source`, rounded as in the trade record. Exits are null while it is open.
WITH fillable AS (
    SELECT * FROM {{flagged_source}} WHERE next_ts IS NOT NULL AND (signal_entry OR signal_exit)
), paired AS (
    SELECT buy.variant, buy.symbol, buy.series_bars, buy.cap,
        buy.next_ts AS entry_date, buy.next_open AS bought_at, buy.bar_index + 1 AS entry_index,
        sell.next_ts AS exit_date, sell.next_open AS sold_at, sell.bar_index + 1 AS exit_index,
        row_number() OVER (PARTITION BY buy.variant, buy.symbol, sell.bar_index ORDER BY buy.bar_index)::INT AS slot
    FROM (FROM fillable WHERE signal_entry) AS buy
    ASOF LEFT JOIN (FROM fillable WHERE signal_exit) AS sell
        ON buy.variant = sell.variant AND buy.symbol = sell.symbol AND buy.bar_index < sell.bar_index
)
SELECT paired.*, coalesce(asset_class, 'unknown') AS asset_class, coalesce(point_value, 20) AS per_point,
    printf('%.2f', bought_at)::DOUBLE AS entry_price,
    printf('%.2f', sold_at)::DOUBLE AS exit_price,
    printf('%.2f', sold_at - bought_at)::DOUBLE AS pnl_points,
    printf('%.2f', (sold_at - bought_at) * per_point)::DOUBLE AS pnl_dollars,
    printf('%.2f', (sold_at - bought_at) * per_point)::DECIMAL(18, 2) AS pnl,
    if(exit_index IS NULL, NULL, if(sold_at - bought_at > 0, 'win', 'loss')) AS result
FROM paired LEFT JOIN instruments USING (symbol)
WHERE slot <= cap
