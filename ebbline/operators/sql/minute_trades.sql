-- The closed trades of the default rule on one-minute bars.
WITH minutes AS (
    SELECT symbol, date_trunc('minute', ts) AS minute, first(price ORDER BY ts, tick_id) AS open,
        max(price) AS high, min(price) AS low, last(price ORDER BY ts, tick_id) AS close
    FROM {{valid_ticks}} GROUP BY ALL
), source AS (SELECT 0 AS variant, minute AS ts, * FROM minutes, {{default_rule}})
FROM {{source_positions}} WHERE exit_index IS NOT NULL
