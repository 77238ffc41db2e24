-- Each request with the `period` that applies to it, which is null where its dates do.
SELECT *, coalesce(nullif(lookback, ''), if(start_date IS NULL OR end_date IS NULL, '1y', NULL)) AS period,
    NOT regexp_full_match(coalesce(period, 'max'), 'max|[1-9]\d{0,2}(d|mo|y)') AS is_bad
FROM run_configs
