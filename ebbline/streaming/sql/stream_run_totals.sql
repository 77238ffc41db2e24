SELECT run_id, trades, winners, losers, total_pnl, profit_factor, last_exit
FROM {{performance_summary}}
JOIN (SELECT run_id, max(exit_date) AS last_exit FROM trade_records GROUP BY ALL) USING (run_id)
