WITH raw AS (
    SELECT symbol, count(*) AS raw_rows, count(DISTINCT (ts, fetched_at)) AS fetches FROM price_bars GROUP BY ALL
)
SELECT symbol, raw_rows, raw_rows - fetches AS repeats, fetches - count(*) AS superseded, count(*) AS bars,
    min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (open + high + low + close IS NULL) AS missing_price,
    count(*) FILTER (high = low) AS flat,
    count(*) FILTER (high < low) AS inverted,
    count(*) FILTER (high >= low AND (open > high OR open < low OR close > high OR close < low)) AS outside_range,
    count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS non_positive
FROM {{latest_bars}} JOIN raw USING (symbol)
GROUP BY symbol, raw_rows, fetches
