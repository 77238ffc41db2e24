SELECT symbol, ts, bar_index, ibs, min_last_days, signal_entry, signal_exit FROM {{flagged_bars}}
