SELECT config_id, request.symbol,
    CASE WHEN is_bad THEN 'bad_lookback' WHEN count(ts) = 0 THEN 'no_data' ELSE 'saved' END AS status,
    count(ts) AS bars, min(ts) AS first_ts, max(ts) AS last_ts
FROM {{history_requests}} AS request LEFT JOIN {{requested_bars}} USING (config_id)
GROUP BY config_id, request.symbol, is_bad
