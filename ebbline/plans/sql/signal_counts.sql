SELECT symbol, bars, count(*) FILTER (tag = 'entry') AS entry_signals, count(*) FILTER (tag = 'exit') AS exit_signals
FROM (SELECT symbol, count(DISTINCT ts) AS bars FROM price_bars GROUP BY ALL)
LEFT JOIN {{signal_export}} USING (symbol)
GROUP BY ALL
