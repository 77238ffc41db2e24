WITH source AS (
    SELECT * FROM {{bar_versions}}, {{default_rule}}, (VALUES (1), (-1)) AS directions(variant)
    QUALIFY row_number() OVER (PARTITION BY variant, symbol, ts ORDER BY variant * epoch_us(fetched_at)) = 1
), signals AS (
    SELECT *, CASE WHEN signal_entry THEN 'entry' WHEN signal_exit THEN 'exit' ELSE 'none' END AS signal
    FROM {{flagged_source}}
)
SELECT symbol, ts, early.signal AS first_signal, late.signal AS final_signal,
    early.ibs AS first_ibs, late.ibs AS final_ibs,
    [early.high, early.low, early.close] IS DISTINCT FROM [late.high, late.low, late.close] AS own_change
FROM signals AS early JOIN signals AS late USING (symbol, ts)
WHERE early.variant = 1 AND late.variant = -1 AND early.signal <> late.signal
