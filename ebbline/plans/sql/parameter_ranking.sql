WITH sets AS (
    SELECT asset_class, set_id, count(*) FILTER (trades > 0) AS traded_symbols,
        count(*) FILTER (total_pnl > 0) AS profitable_symbols, sum(total_pnl::DECIMAL(18, 2))::DOUBLE AS total_pnl,
        median(sweep.total_pnl) FILTER (trades > 0) AS median_pnl
    FROM {{parameter_sweep}} AS sweep JOIN {{symbol_classes}} USING (symbol) GROUP BY 1, 2
)
SELECT *, (row_number() OVER (PARTITION BY asset_class ORDER BY profitable_symbols DESC, total_pnl DESC, set_id))::INT
    AS place
FROM sets
