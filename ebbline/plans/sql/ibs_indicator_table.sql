SELECT symbol, ts, open, close, high, low,
    CASE WHEN high + low + close IS NULL OR close = low THEN 0
         WHEN high = low THEN sign(close - low) * 'inf'::DOUBLE
         ELSE (close - low) / (high - low) END AS ibs_value,
    CASE WHEN ibs_value < 0.2 THEN 'entry' WHEN ibs_value > 0.6 THEN 'exit' END AS tag
FROM {{latest_bars}}
