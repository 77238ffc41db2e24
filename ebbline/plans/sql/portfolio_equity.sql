WITH trades AS (FROM {{closed_trades}}), days AS (
    SELECT trade_date, sum(opens)::BIGINT AS opened, sum(1 - opens)::BIGINT AS closed, coalesce(sum(pnl), 0) AS gain
    FROM (SELECT exit_date::DATE AS trade_date, 0 AS opens, pnl FROM trades
          UNION ALL SELECT entry_date::DATE, 1, NULL FROM trades)
    GROUP BY ALL
), curve AS (SELECT *, sum(gain) OVER (ORDER BY trade_date) AS total FROM days)
SELECT trade_date, opened, closed, (sum(opened - closed) OVER so_far)::BIGINT AS positions,
    gain::DOUBLE AS pnl, total::DOUBLE AS equity, (total - max(total) OVER so_far)::DOUBLE AS drawdown
FROM curve WINDOW so_far AS (ORDER BY trade_date)
