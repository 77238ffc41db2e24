SELECT run_id, entry_index, count(ts) AS bars, min(low) AS lowest,
    first(ts ORDER BY low, ts) FILTER (low IS NOT NULL) AS lowest_ts, max(high) AS highest,
    min(low) - entry_price AS adverse_points, max(high) - entry_price AS favorable_points
FROM {{recorded_trades}} AS trades LEFT JOIN {{latest_bars}} AS stored
    ON trades.symbol = stored.symbol AND entry_date <= ts AND ts < exit_date
GROUP BY run_id, entry_index, entry_price
