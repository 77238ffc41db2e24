WITH levels AS (
    SELECT symbol, pnl, unnest(['month', 'year', 'class', 'total']) AS level,
        unnest([asset_class, asset_class, asset_class, 'all']) AS class,
        unnest([strftime(entry_date, '%Y-%m'), strftime(entry_date, '%Y'), 'all', 'all']) AS span
    FROM {{closed_trades}}
)
SELECT level, class AS asset_class, span, count(*) AS trades, count(DISTINCT symbol) AS symbols,
    count(*) FILTER (pnl > 0) AS winners, coalesce(sum(pnl), 0)::DOUBLE AS total_pnl
FROM levels GROUP BY 1, 2, 3
