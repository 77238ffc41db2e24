-- Each archived trade once, with non-finite amounts as nulls.
SELECT * REPLACE (
    if(isfinite(entry_price), entry_price, NULL) AS entry_price,
    if(isfinite(exit_price), exit_price, NULL) AS exit_price,
    if(isfinite(pnl_points), pnl_points, NULL) AS pnl_points,
    if(isfinite(pnl_dollars), pnl_dollars, NULL) AS pnl_dollars
),
    if(isfinite(trade_records.pnl_dollars), trade_records.pnl_dollars, NULL)::DECIMAL(18, 2) AS pnl,
    count(*) OVER (PARTITION BY run_id, entry_index) AS copies
FROM trade_records
QUALIFY row_number() OVER (PARTITION BY run_id, entry_index) = 1
