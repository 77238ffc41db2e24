WITH closing AS (
    SELECT *, ts::DATE AS bar_date FROM {{flagged_bars}} QUALIFY ts = max(ts) OVER (PARTITION BY symbol, ts::DATE)
)
SELECT bar_date, (row_number() OVER (PARTITION BY bar_date ORDER BY ibs, volume DESC NULLS LAST, symbol))::INT AS place,
    symbol, ibs, count(*) OVER (PARTITION BY bar_date) AS candidates
FROM closing WHERE signal_entry AND high > low AND close >= low
QUALIFY place <= 5
