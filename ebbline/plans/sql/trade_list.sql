-- DuckDB maps letters to upper case one by one, whereas Unicode turns ß into two.
SELECT run_id, entry_index,
    strftime(entry_date, '%Y-%m-%d') AS entry_day, coalesce(printf('%.2f', entry_price), 'nan') AS entry_price,
    strftime(exit_date, '%Y-%m-%d') AS exit_day, coalesce(printf('%.2f', exit_price), 'nan') AS exit_price,
    coalesce(printf('%.2f', pnl_points), 'nan') AS pnl_points,
    '$' || coalesce(format('{:,.2f}', pnl_dollars), 'nan') AS pnl_dollars,
    upper(replace(result, 'ß', 'ss')) AS result, if(pnl > 0, 'profit', 'loss') AS pnl_class
FROM {{recorded_trades}}
