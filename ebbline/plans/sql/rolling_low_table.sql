SELECT symbol, ts, low, min_last_days FROM {{flagged_bars}}
