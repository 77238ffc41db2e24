WITH symbol_days AS (
    SELECT symbol, ts::DATE AS day,
        product(1 + market_return * weight) - 1 AS own, product(1 + market_return) - 1 AS market
    FROM {{weighted_returns}} GROUP BY ALL
), days AS (SELECT year(day)::INT AS year, day, avg(own) AS own, avg(market) AS market FROM symbol_days GROUP BY ALL),
grown AS (SELECT *, product(1 + own) OVER (PARTITION BY year ORDER BY day) AS worth FROM days),
peaked AS (SELECT *, greatest(max(worth) OVER (PARTITION BY year ORDER BY day), 1) AS peak FROM grown)
SELECT year, count(*) AS days, product(1 + own) - 1 AS rule_return, product(1 + market) - 1 AS market_return,
    stddev_samp(own) * sqrt(252) AS volatility, 252 * avg(own) / nullif(volatility, 0) AS sharpe,
    covar_samp(own, market) / nullif(var_samp(market), 0) AS beta, min(worth / peak - 1) AS max_drawdown
FROM peaked GROUP BY year
