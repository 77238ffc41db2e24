SELECT * FROM (
    SELECT run_id, entry_index, unnest([
        if(copies > 1, 'repeated', NULL),
        if(entry_price + exit_price + pnl_points + pnl_dollars IS NULL, 'missing_amount', NULL),
        if(exit_date <= entry_date OR exit_index <= entry_index, 'bad_order', NULL),
        if(abs(exit_price - entry_price - pnl_points) > 0.015, 'points_mismatch', NULL),
        if(abs(pnl_points * point_value - pnl_dollars) > 0.006 * (point_value + 1), 'dollars_mismatch', NULL),
        if(result NOT IN ('win', 'loss') OR result = 'win' AND pnl_points < 0 OR result = 'loss' AND pnl_points > 0,
           'bad_result', NULL)
    ]) AS problem, symbol
    FROM {{recorded_trades}} LEFT JOIN instruments USING (symbol)
)
WHERE problem IS NOT NULL
