SELECT symbol, side, bar_index, ts, open, high, low, close, series_bars AS bars
FROM {{flagged_bars}}, (VALUES ('head'), ('tail')) AS sides(side)
WHERE if(side = 'head', bar_index, series_bars - 1 - bar_index) < 5
