-- `book` walks through each cycle's entries, and lists the bars from which the held ones no longer count.
WITH RECURSIVE bars AS MATERIALIZED (FROM {{flagged_bars}}), entries AS MATERIALIZED (
    SELECT buy.symbol, buy.next_ts AS entry_date, buy.next_open AS bought_at, buy.bar_index + 1 AS entry_index,
        if(bought_at > 0, bought_at * 0.98::DOUBLE, NULL) AS stop,
        sell.next_ts AS sale_date, sell.next_open AS sale_price,
        coalesce(sell.bar_index + 1, buy.series_bars) AS cycle,
        row_number() OVER (PARTITION BY buy.symbol, sell.bar_index ORDER BY buy.bar_index) AS turn
    FROM (FROM bars WHERE signal_entry AND next_ts IS NOT NULL) AS buy
    ASOF LEFT JOIN (FROM bars WHERE signal_exit) AS sell ON buy.symbol = sell.symbol AND buy.bar_index < sell.bar_index
), outcomes AS MATERIALIZED (
    SELECT entries.*, coalesce(bar.ts, sale_date) AS exit_date, coalesce(bar.bar_index, cycle) AS exit_index,
        CASE WHEN bar.ts IS NULL THEN 'signal' WHEN bar.open <= stop THEN 'gap' ELSE 'stop' END AS exit_reason,
        CASE exit_reason WHEN 'signal' THEN sale_price WHEN 'gap' THEN bar.open ELSE stop END AS sold_at,
        exit_index + (exit_reason = 'stop')::INT AS freed
    FROM entries LEFT JOIN bars AS bar ON bar.symbol = entries.symbol
        AND bar.bar_index >= entry_index AND bar.bar_index < cycle AND least(bar.open, bar.low) <= stop
    QUALIFY row_number() OVER (PARTITION BY entries.symbol, entry_index ORDER BY bar.bar_index) = 1
), book AS (
    SELECT symbol, cycle, turn, true AS is_filled, [freed] AS held FROM outcomes WHERE turn = 1
    UNION ALL
    SELECT symbol, cycle, turn, len(remaining) < 3, if(len(remaining) < 3, list_append(remaining, freed), remaining)
    FROM (
        SELECT outcomes.*, [until FOR until IN held IF until > entry_index] AS remaining
        FROM book JOIN outcomes
            ON (outcomes.symbol, outcomes.cycle, outcomes.turn) = (book.symbol, book.cycle, book.turn + 1)
    )
)
SELECT symbol, entry_date, printf('%.2f', bought_at)::DOUBLE AS entry_price, entry_index,
    exit_date, printf('%.2f', sold_at)::DOUBLE AS exit_price, exit_index,
    printf('%.2f', sold_at - bought_at)::DOUBLE AS pnl_points,
    printf('%.2f', (sold_at - bought_at) * coalesce(point_value, 20))::DOUBLE AS pnl_dollars,
    if(sold_at > bought_at, 'win', 'loss') AS result, exit_reason
FROM outcomes JOIN book USING (symbol, cycle, turn) LEFT JOIN instruments USING (symbol)
WHERE is_filled AND exit_date IS NOT NULL
