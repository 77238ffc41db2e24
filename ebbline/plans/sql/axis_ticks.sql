SELECT symbol, bar_index, strftime(ts, '%Y-%m-%d') AS label
FROM {{flagged_bars}} WHERE bar_index % greatest(1, series_bars // 30) = 0
