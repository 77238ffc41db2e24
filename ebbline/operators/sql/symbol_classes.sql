SELECT DISTINCT symbol, coalesce(asset_class, 'unknown') AS asset_class
FROM price_bars LEFT JOIN instruments USING (symbol)
