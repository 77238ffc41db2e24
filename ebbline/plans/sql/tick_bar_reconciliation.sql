WITH tick AS (FROM {{daily_bars_from_ticks}}), bar AS (
    SELECT symbol, timezone(coalesce(time_zone, 'UTC'), ts)::DATE AS session_date, count(*) AS bars,
        first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close
    FROM {{latest_bars}} LEFT JOIN {{known_zones}} USING (symbol) GROUP BY 1, 2
), compared AS (
    SELECT symbol, session_date, bars, tick.close AS tick_close, bar.close AS bar_close, concat_ws(',',
        if(abs(bar.open - tick.open) <= 1e-6 * tick.open, NULL, 'open'),
        if(abs(bar.high - tick.high) <= 1e-6 * tick.high, NULL, 'high'),
        if(abs(bar.low - tick.low) <= 1e-6 * tick.low, NULL, 'low'),
        if(abs(bar.close - tick.close) <= 1e-6 * tick.close, NULL, 'close')) AS apart
    FROM tick FULL JOIN bar USING (symbol, session_date)
)
SELECT symbol, session_date,
    CASE WHEN bars IS NULL THEN 'no_bars' WHEN tick_close IS NULL THEN 'no_ticks'
         WHEN apart = '' THEN 'match' ELSE 'mismatch' END AS status,
    if(status = 'mismatch', apart, '') AS differing, tick_close, bar_close
FROM compared
JOIN (SELECT symbol, min(session_date) AS first_day, max(session_date) AS last_day FROM tick GROUP BY ALL)
    USING (symbol)
WHERE session_date BETWEEN first_day AND last_day
