-- Indicators and signals of `source`: bars with a rule's columns, one series per `variant` and symbol.
WITH measured AS (
    SELECT *,
        row_number() OVER series - 1 AS bar_index,
        count(*) OVER (PARTITION BY variant, symbol) AS series_bars,
        lead(ts) OVER series AS next_ts,
        lead(open) OVER series AS next_open,
        if(high = low, 0, coalesce((close - low) / (high - low), 0)) AS ibs,
        if(high = low, 0, (close - low) / (high - low)) AS export_ibs,
        if(count(low) OVER recent = window_bars, min(low) OVER recent, NULL) AS min_last_days
    FROM source
    WINDOW series AS (PARTITION BY variant, symbol ORDER BY ts),
        recent AS (PARTITION BY variant, symbol ORDER BY ts ROWS window_bars - 1 PRECEDING)
)
SELECT *,
    coalesce(ibs < entry_threshold AND low <= min_last_days, false) AS signal_entry,
    ibs > exit_threshold AS signal_exit
FROM measured
