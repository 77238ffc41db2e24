SELECT DISTINCT * FROM ticks WHERE isfinite(price) AND price > 0
