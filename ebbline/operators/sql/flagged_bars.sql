-- The stored bars under the default rule.
WITH source AS (SELECT 0 AS variant, * FROM {{latest_bars}}, {{default_rule}})
FROM {{flagged_source}}
