WITH old AS (FROM {{flagged_bars}}), new AS (
    WITH source AS (SELECT 0 AS variant, * FROM {{merge_bar_updates}}, {{default_rule}})
    FROM {{flagged_source}}
)
SELECT symbol, ts,
    CASE WHEN old.ibs IS NULL THEN 'insert' WHEN new.ibs IS NULL THEN 'delete' ELSE 'update' END AS change,
    new.ibs, new.min_last_days, new.signal_entry, new.signal_exit
FROM old FULL JOIN new USING (symbol, ts)
WHERE old.ibs IS DISTINCT FROM new.ibs OR old.min_last_days IS DISTINCT FROM new.min_last_days
    OR old.signal_entry <> new.signal_entry OR old.signal_exit <> new.signal_exit
