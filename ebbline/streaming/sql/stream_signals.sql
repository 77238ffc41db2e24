WITH source AS (SELECT 0 AS variant, * FROM {{accepted_bars}}, {{default_rule}})
SELECT symbol, ts, if(signal_entry, 'entry', 'exit') AS tag, ibs, fetched_at
FROM {{flagged_source}} WHERE signal_entry OR signal_exit
