WITH held AS (FROM {{opened_positions}}), holding AS (
    SELECT symbol, count(*) AS bars, printf('%.2f', coalesce(any_value(point_value), 20) * (
        last(close ORDER BY ts) FILTER (close IS NOT NULL) - first(open ORDER BY ts) FILTER (open IS NOT NULL)
    ))::DECIMAL(18, 2) AS gain
    FROM {{latest_bars}} LEFT JOIN instruments USING (symbol) GROUP BY symbol
), invested AS (
    SELECT symbol, count(DISTINCT bar) AS held_bars
    FROM (SELECT symbol, unnest(range(entry_index, coalesce(exit_index, series_bars))) AS bar FROM held) GROUP BY ALL
)
SELECT symbol, coalesce(earned, 0)::DOUBLE AS rule_pnl, gain::DOUBLE AS hold_pnl,
    (coalesce(earned, 0) - gain)::DOUBLE AS excess_pnl, coalesce(held_bars, 0) / bars AS exposure
FROM holding
LEFT JOIN (SELECT symbol, sum(pnl) AS earned FROM held GROUP BY ALL) USING (symbol)
LEFT JOIN invested USING (symbol)
