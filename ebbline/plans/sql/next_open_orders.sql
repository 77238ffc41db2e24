WITH held AS (SELECT symbol, count(*) AS units FROM {{opened_positions}} WHERE exit_index IS NULL GROUP BY ALL)
SELECT symbol, ts, ibs, coalesce(units, 0)::INT AS positions,
    CASE WHEN signal_exit AND positions > 0 THEN 'sell' WHEN signal_entry AND positions < 3 THEN 'buy'
         WHEN positions > 0 THEN 'hold' ELSE 'none' END AS action,
    CASE action WHEN 'sell' THEN positions WHEN 'buy' THEN 1 ELSE 0 END AS quantity
FROM {{flagged_bars}} LEFT JOIN held USING (symbol)
WHERE next_ts IS NULL
