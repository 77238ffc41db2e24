-- The statistics of each `run` in `profits`, which has run, entry_index and the exact pnl.
WITH curve AS (
    SELECT *, sum(pnl) OVER (PARTITION BY run ORDER BY entry_index) AS equity FROM profits
), sums AS (
    SELECT run, count(*) AS trades, count(pnl) AS priced,
        count(*) FILTER (pnl > 0) AS winners, count(*) FILTER (pnl <= 0) AS losers,
        coalesce(sum(pnl) FILTER (pnl > 0), 0) AS gained, coalesce(sum(pnl) FILTER (pnl <= 0), 0) AS lost,
        coalesce(max(pnl) FILTER (pnl > 0), 0)::DOUBLE AS largest_winner,
        coalesce(min(pnl) FILTER (pnl <= 0), 0)::DOUBLE AS largest_loser,
        min(drawdown)::DOUBLE AS max_drawdown,
        stddev_samp(pnl) * (count(DISTINCT pnl) > 1)::INT AS spread,
        stddev_samp(pnl) FILTER (pnl <= 0) * (count(DISTINCT pnl) FILTER (pnl <= 0) > 1)::INT AS loser_spread
    FROM (SELECT *, equity - max(equity) OVER (PARTITION BY run ORDER BY entry_index) AS drawdown FROM curve)
    GROUP BY run
)
SELECT *, 100 * winners / trades AS win_rate,
    gained::DOUBLE AS gross_profit, lost::DOUBLE AS gross_loss, (gained + lost)::DOUBLE AS total_pnl,
    (gained + lost)::DOUBLE / nullif(priced, 0) AS avg_pnl,
    if(lost = 0, 'inf'::DOUBLE, abs(gained::DOUBLE / lost::DOUBLE)) AS profit_factor,
    if(winners = 0, 0, gained::DOUBLE / winners) AS avg_winner,
    if(losers = 0, 0, lost::DOUBLE / losers) AS avg_loser,
    if(spread = 0, 0, avg_pnl / spread) AS sharpe,
    if(loser_spread = 0, 0, avg_pnl / loser_spread) AS sortino
FROM sums
