SELECT 0.2::DOUBLE AS entry_threshold, 0.6::DOUBLE AS exit_threshold, 10 AS window_bars, 3 AS cap
