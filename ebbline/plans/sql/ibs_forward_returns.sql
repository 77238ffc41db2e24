WITH ahead AS (
    SELECT *, lead(open, horizon + 1) OVER (PARTITION BY horizon, symbol ORDER BY ts) AS later_open
    FROM {{flagged_bars}}, (VALUES (1), (5), (10)) AS horizons(horizon)
)
SELECT asset_class, least(floor(10 * ibs), 9)::INT AS band, coalesce(low <= min_last_days, false) AS at_low, horizon,
    count(*) AS observations, avg(later_open / next_open - 1) AS mean_return,
    avg((later_open / next_open - 1 > 0)::INT) AS up_share
FROM ahead JOIN {{symbol_classes}} USING (symbol)
WHERE high > low AND low <= close AND close <= high AND next_open > 0 AND later_open > 0
GROUP BY 1, 2, 3, 4
