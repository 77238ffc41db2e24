WITH bars AS (
    SELECT *, last(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts) AS mark FROM {{flagged_bars}}
), valued AS (
    SELECT bars.symbol, ts, (count(entry_index) FILTER (coalesce(exit_index > bar_index, true)))::INT AS positions,
        coalesce(sum(pnl) FILTER (exit_index = bar_index), 0) AS sold,
        coalesce(sum(printf('%.2f', (mark - bought_at) * per_point)::DECIMAL(18, 2))
            FILTER (coalesce(exit_index > bar_index, true)), 0) AS floating
    FROM bars LEFT JOIN {{opened_positions}} AS held
        ON bars.symbol = held.symbol AND bar_index BETWEEN entry_index AND coalesce(exit_index, held.series_bars)
    GROUP BY 1, 2
), curve AS (SELECT *, sum(sold) OVER (PARTITION BY symbol ORDER BY ts) + floating AS total FROM valued)
SELECT symbol, ts, positions, (total - floating)::DOUBLE AS realized, floating::DOUBLE AS unrealized,
    total::DOUBLE AS equity, (total - max(total) OVER (PARTITION BY symbol ORDER BY ts))::DOUBLE AS drawdown
FROM curve
