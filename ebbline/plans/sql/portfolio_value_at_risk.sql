WITH bars AS (
    SELECT symbol, ts, adjusted.close AS adjusted_close, positions * coalesce(point_value, 20)
        * last(stored.close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts) AS worth
    FROM {{latest_bars}} AS stored JOIN {{adjusted_bars}} AS adjusted USING (symbol, ts)
    JOIN {{marked_equity}} USING (symbol, ts) LEFT JOIN instruments USING (symbol)
), symbol_days AS MATERIALIZED (
    SELECT symbol, ts::DATE AS date, dense_rank() OVER (ORDER BY ts::DATE) AS day,
        last(coalesce(worth, 0) ORDER BY ts) AS worth,
        last(adjusted_close ORDER BY ts) FILTER (adjusted_close > 0) AS close
    FROM bars GROUP BY symbol, ts::DATE
), calendar AS (SELECT DISTINCT date, day FROM symbol_days), changes AS (
    SELECT symbol, day AS replayed, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS change
    FROM symbol_days WHERE close IS NOT NULL
), held AS (
    SELECT symbol, worth, unnest(range(since, until)) AS day
    FROM (
        SELECT symbol, worth, day AS since, lead(day, 1, day + 1) OVER (PARTITION BY symbol ORDER BY day) AS until
        FROM symbol_days
    )
    WHERE worth <> 0
), replays AS (
    SELECT day, replayed, fsum(worth * change) AS pnl
    FROM (SELECT *, unnest(range(day - 249, day + 2)) AS replayed FROM held)
    JOIN changes USING (symbol, replayed) GROUP BY ALL
), risks AS (
    SELECT date, day, min(coalesce(pnl, 0), 3) FILTER (replayed <= day) AS worst,
        max(coalesce(pnl, 0)) FILTER (replayed > day) AS next_pnl
    FROM (SELECT *, unnest(range(day - 249, day + 2)) AS replayed FROM calendar) LEFT JOIN replays USING (day, replayed)
    WHERE day >= 250 AND replayed <= (SELECT max(day) FROM calendar) GROUP BY ALL
)
SELECT date AS risk_date, coalesce(exposure, 0) AS exposure, -worst[3] AS value_at_risk,
    -list_avg(worst) AS expected_shortfall, next_pnl
FROM risks LEFT JOIN (SELECT day, fsum(worth) AS exposure FROM held GROUP BY day) USING (day)
