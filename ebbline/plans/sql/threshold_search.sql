WITH RECURSIVE grid AS MATERIALIZED (
    SELECT classes.asset_class, e, x, coalesce(trades, 0) AS trades, coalesce(total_pnl, 0) AS score
    FROM (SELECT DISTINCT asset_class FROM {{symbol_classes}}) AS classes
    CROSS JOIN range(1, 20) AS entries(e) CROSS JOIN range(1, 20) AS exits(x)
    LEFT JOIN {{threshold_surface}} AS surface
        ON surface.asset_class = classes.asset_class AND entry_threshold = e / 20 AND exit_threshold = x / 20
    WHERE e < x
), moves AS (
    SELECT here.asset_class, here.e, here.x, there.e AS next_e, there.x AS next_x
    FROM grid AS here JOIN grid AS there USING (asset_class)
    WHERE abs(here.e - there.e) + abs(here.x - there.x) = 1 AND there.score > here.score
    QUALIFY row_number() OVER (PARTITION BY here.asset_class, here.e, here.x
        ORDER BY there.score DESC, there.e, there.x) = 1
), path AS (
    SELECT asset_class, 0 AS step, e, x FROM grid WHERE e = 4 AND x = 12
    UNION ALL
    SELECT asset_class, step + 1, next_e, next_x FROM path JOIN moves USING (asset_class, e, x)
)
SELECT asset_class, step, e / 20 AS entry_threshold, x / 20 AS exit_threshold, trades, score AS total_pnl,
    step = max(step) OVER (PARTITION BY asset_class) AS is_final
FROM path JOIN grid USING (asset_class, e, x)
