WITH gaps AS (
    SELECT symbol, day AS previous_date, lead(day) OVER (PARTITION BY symbol ORDER BY day) AS next_date
    FROM (SELECT DISTINCT symbol, ts::DATE AS day FROM price_bars)
), between_days AS (
    SELECT gaps.*, exchange, previous_date + unnest(range(1, next_date - previous_date))::INT AS holiday_date
    FROM gaps LEFT JOIN instruments USING (symbol)
)
SELECT symbol, previous_date, next_date, count(*) AS missing
FROM between_days ANTI JOIN market_holidays USING (exchange, holiday_date)
WHERE isodow(holiday_date) <= 5
GROUP BY ALL
