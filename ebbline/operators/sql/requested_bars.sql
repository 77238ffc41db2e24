-- The bars that each request takes.
WITH requests AS (
    SELECT *, try_cast(regexp_extract(period, '^\d{1,3}') AS INT) AS amount FROM {{history_requests}} WHERE NOT is_bad
), bars AS (SELECT *, max(ts) OVER (PARTITION BY symbol) AS last_bar FROM {{latest_bars}})
SELECT config_id, set_id, bars.*
FROM requests JOIN bars USING (symbol)
WHERE CASE
    WHEN period IS NULL THEN ts::DATE >= start_date AND ts::DATE < end_date
    WHEN period = 'max' THEN true
    WHEN period LIKE '%d' THEN ts >= last_bar - to_days(amount)
    WHEN period LIKE '%mo' THEN ts >= last_bar - to_months(amount)
    ELSE ts >= last_bar - to_years(amount)
END
