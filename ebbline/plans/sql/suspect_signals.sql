WITH suspects AS (
    SELECT symbol, ts, if(signal_entry, 'entry', 'exit') AS tag,
        CASE WHEN high + low + close IS NULL THEN 'missing_price' WHEN high = low THEN 'flat_bar'
             WHEN high < low THEN 'inverted_range' WHEN close > high OR close < low THEN 'close_outside' END AS cause,
        ibs
    FROM {{flagged_bars}} WHERE (signal_entry OR signal_exit) AND cause IS NOT NULL
)
SELECT suspects.*, indicator.tag AS indicator_tag, listed.ibs IS NOT NULL AS exported
FROM suspects
LEFT JOIN {{signal_export}} AS listed USING (symbol, ts, tag)
JOIN {{ibs_indicator_table}} AS indicator USING (symbol, ts)
