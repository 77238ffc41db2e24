WITH changes AS (
    SELECT * FROM (SELECT DISTINCT symbol, ts, open, high, low, close, fetched_at FROM {{bar_versions}})
    QUALIFY [open, high, low, close]
        IS DISTINCT FROM lag([open, high, low, close]) OVER (PARTITION BY symbol, ts ORDER BY fetched_at)
)
SELECT symbol, ts, (row_number() OVER bar)::INT AS version, open, high, low, close,
    fetched_at AS valid_from, lead(fetched_at) OVER bar AS valid_to
FROM changes WINDOW bar AS (PARTITION BY symbol, ts ORDER BY fetched_at)
