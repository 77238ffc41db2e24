WITH source AS (
    SELECT 100 * e + x AS variant, symbol, ts, open, high, low, close,
        e / 20 AS entry_threshold, x / 20 AS exit_threshold, 10 AS window_bars, 3 AS cap
    FROM {{latest_bars}}, range(1, 20) AS entries(e), range(1, 20) AS exits(x) WHERE e < x
), grid AS (
    SELECT * FROM (SELECT DISTINCT asset_class FROM {{symbol_classes}}), (SELECT DISTINCT variant FROM source)
)
SELECT asset_class, variant // 100 / 20 AS entry_threshold, variant % 100 / 20 AS exit_threshold,
    count(result) AS trades, coalesce(sum(pnl), 0)::DOUBLE AS total_pnl
FROM grid LEFT JOIN {{source_positions}} USING (asset_class, variant) GROUP BY asset_class, variant
