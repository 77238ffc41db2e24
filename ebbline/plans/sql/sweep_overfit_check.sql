WITH monthly AS (
    SELECT variant AS set_id, date_trunc('month', exit_date) AS month, sum(pnl) AS pnl
    FROM {{sweep_trades}} WHERE pnl IS NOT NULL GROUP BY 1, 2
), blocks AS (
    SELECT month, 8 * (row_number() OVER (ORDER BY month) - 1) // count(*) OVER () AS block FROM monthly GROUP BY month
), splits AS (
    SELECT [a, b, c, d] AS chosen
    FROM range(8) AS w(a), range(8) AS x(b), range(8) AS y(c), range(8) AS z(d) WHERE a < b AND b < c AND c < d
), scores AS (
    SELECT array_to_string(chosen, '') AS train_blocks, set_id,
        coalesce(sum(pnl) FILTER (list_contains(chosen, block)), 0)::DOUBLE AS train_pnl,
        coalesce(sum(pnl) FILTER (NOT list_contains(chosen, block)), 0)::DOUBLE AS test_pnl
    FROM splits CROSS JOIN parameter_sets LEFT JOIN (FROM monthly JOIN blocks USING (month)) USING (set_id)
    GROUP BY 1, 2
)
SELECT *, (rank() OVER (PARTITION BY train_blocks ORDER BY test_pnl DESC))::INT AS test_rank,
    test_rank > (SELECT count(*) / 2 FROM parameter_sets) AS overfit
FROM scores
QUALIFY row_number() OVER (PARTITION BY train_blocks ORDER BY train_pnl DESC, set_id) = 1
