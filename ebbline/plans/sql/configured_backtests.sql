WITH source AS (
    SELECT config_id AS variant, bars.*, coalesce(sets.entry_threshold, 0.2) AS entry_threshold,
        coalesce(sets.exit_threshold, 0.6) AS exit_threshold,
        coalesce(min_last_days, 10) AS window_bars, coalesce(max_open_positions, 3) AS cap
    FROM {{requested_bars}} AS bars LEFT JOIN parameter_sets AS sets ON bars.set_id = sets.set_id
    WHERE bars.set_id IS NOT DISTINCT FROM sets.set_id
), closed AS (SELECT variant AS config_id, result, pnl_points, pnl FROM {{source_positions}} WHERE result IS NOT NULL)
SELECT config_id, run_configs.symbol,
    CASE WHEN set_id IS NOT NULL AND min_last_days IS NULL THEN 'unknown_set'
         WHEN served.status <> 'saved' THEN served.status
         WHEN count(result) = 0 THEN 'no_trades' ELSE 'ok' END AS status,
    count(result) AS trades, count(*) FILTER (result = 'win') AS wins, count(*) FILTER (result = 'loss') AS losses,
    coalesce(sum(pnl_points::DECIMAL(18, 2)), 0)::DOUBLE AS total_points, coalesce(sum(pnl), 0)::DOUBLE AS total_dollars
FROM run_configs
LEFT JOIN parameter_sets USING (set_id)
JOIN {{extract_requested_history}} AS served USING (config_id)
LEFT JOIN closed USING (config_id)
GROUP BY config_id, run_configs.symbol, set_id, min_last_days, served.status
