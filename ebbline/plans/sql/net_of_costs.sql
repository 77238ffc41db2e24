WITH costed AS (
    SELECT run_id, cost_ticks,
        2 * cost_ticks * (coalesce(tick_size, 0.25) * coalesce(point_value, 20))::DECIMAL(24, 6) AS cost,
        pnl - cost AS net
    FROM {{recorded_trades}} LEFT JOIN instruments USING (symbol), (VALUES (0), (1), (2), (4)) AS costs(cost_ticks)
    WHERE pnl IS NOT NULL
)
SELECT run_id, cost_ticks, count(*) AS trades, count(*) FILTER (net > 0) AS winners,
    sum(cost)::DOUBLE AS total_cost, sum(net)::DOUBLE AS net_pnl,
    coalesce(coalesce(sum(net) FILTER (net > 0), 0)::DOUBLE / -(sum(net) FILTER (net < 0))::DOUBLE, 'inf')
        AS profit_factor
FROM costed GROUP BY 1, 2
