FROM {{valid_ticks}} WHERE received_at <= ts + INTERVAL 10 MINUTE
