-- The closed trades of every parameter set; `variant` is the set_id.
WITH source AS (
    SELECT set_id AS variant, bars.*, entry_threshold, exit_threshold,
        min_last_days AS window_bars, max_open_positions AS cap
    FROM {{latest_bars}} AS bars, parameter_sets
)
FROM {{source_positions}} WHERE exit_index IS NOT NULL
