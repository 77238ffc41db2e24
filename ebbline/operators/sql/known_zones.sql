SELECT symbol, time_zone FROM instruments WHERE time_zone IN (SELECT name FROM pg_timezone_names())
