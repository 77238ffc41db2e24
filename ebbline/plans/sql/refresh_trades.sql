WITH old AS (FROM {{closed_trades}}), new AS (
    WITH source AS (SELECT 0 AS variant, * FROM {{merge_bar_updates}}, {{default_rule}})
    FROM {{source_positions}} WHERE result IS NOT NULL
)
SELECT symbol, entry_date,
    CASE WHEN old.result IS NULL THEN 'insert' WHEN new.result IS NULL THEN 'delete' ELSE 'update' END AS change,
    old.exit_date AS old_exit_date, new.exit_date AS new_exit_date,
    old.pnl_dollars AS old_pnl, new.pnl_dollars AS new_pnl
FROM old FULL JOIN new USING (symbol, entry_date)
WHERE old.exit_date IS DISTINCT FROM new.exit_date OR old.result <> new.result
    OR [old.entry_price, old.exit_price, old.pnl_points, old.pnl_dollars]
        IS DISTINCT FROM [new.entry_price, new.exit_price, new.pnl_points, new.pnl_dollars]
