-- The positions of the default rule on the stored bars.
WITH source AS (SELECT 0 AS variant, * FROM {{latest_bars}}, {{default_rule}})
FROM {{source_positions}}
