WITH periods AS (
    SELECT symbol, bar_size, date_trunc(unit, ts) AS start,
        first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close,
        coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS bars
    FROM {{latest_bars}}, (VALUES ('1d', 'day'), ('1wk', 'week'), ('1mo', 'month')) AS sizes(bar_size, unit)
    GROUP BY 1, 2, 3
)
SELECT symbol, bar_size, start AS ts, open, high, low, close, volume, bars FROM periods
