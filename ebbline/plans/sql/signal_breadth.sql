WITH days AS (
    SELECT ts::DATE AS bar_date, count(DISTINCT symbol) AS symbols,
        count(DISTINCT symbol) FILTER (signal_entry) AS entry_symbols,
        count(DISTINCT symbol) FILTER (signal_exit) AS exit_symbols
    FROM {{flagged_bars}} GROUP BY 1
)
SELECT *, entry_symbols / symbols AS entry_share,
    if(row_number() OVER (ORDER BY bar_date) > 20, sum(entry_symbols) OVER usual / sum(symbols) OVER usual, NULL)
        AS usual_share
FROM days WINDOW usual AS (ORDER BY bar_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
