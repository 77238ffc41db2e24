WITH source AS (
    SELECT 'live' AS variant, * FROM {{accepted_bars}}, {{default_rule}}
    UNION ALL BY NAME
    SELECT 'final' AS variant, * FROM {{latest_bars}}, {{default_rule}}
), sums AS (
    SELECT symbol,
        count(result) FILTER (variant = 'live') AS live_trades,
        coalesce(sum(pnl) FILTER (variant = 'live'), 0) AS live_sum,
        count(result) FILTER (variant = 'final') AS final_trades,
        coalesce(sum(pnl) FILTER (variant = 'final'), 0) AS final_sum
    FROM (SELECT DISTINCT symbol FROM price_bars) LEFT JOIN {{source_positions}} USING (symbol)
    GROUP BY symbol
)
SELECT symbol, live_trades, live_sum::DOUBLE AS live_pnl, final_trades, final_sum::DOUBLE AS final_pnl,
    (final_sum - live_sum)::DOUBLE AS drift
FROM sums
