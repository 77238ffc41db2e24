WITH bars AS (SELECT *, strftime(ts, '%Y-%m-%d') AS label FROM {{flagged_bars}})
SELECT 'trades' AS chart, symbol, bar_index, 'entry' AS tag, low * 0.995 AS marker_price, ibs, label
FROM bars WHERE signal_entry
UNION ALL
SELECT 'trades', symbol, bar_index, 'exit', high * 1.005, ibs, label FROM bars WHERE signal_exit
UNION ALL
SELECT 'signals', symbol, bar_index, tag, if(tag = 'entry', bars.low * 0.999, bars.high * 1.001), exported.ibs, label
FROM {{signal_export}} AS exported JOIN bars USING (symbol, ts)
