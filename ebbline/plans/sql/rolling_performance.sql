WITH priced AS (FROM {{recorded_trades}} WHERE pnl IS NOT NULL)
SELECT run_id, moment.exit_date, count(*) AS trades, 100 * count(*) FILTER (pnl > 0) / count(*) AS win_rate,
    sum(pnl)::DOUBLE AS total_pnl,
    CASE WHEN count(*) = 1 THEN NULL WHEN min(pnl) = max(pnl) THEN 0 ELSE avg(pnl) / stddev_samp(pnl) END AS sharpe
FROM (SELECT DISTINCT run_id, exit_date FROM priced) AS moment JOIN priced USING (run_id)
WHERE priced.exit_date <= moment.exit_date AND priced.exit_date > moment.exit_date - to_hours(365 * 24)
GROUP BY 1, 2
