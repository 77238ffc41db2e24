WITH islands AS (
    SELECT *, pnl > 0 AS won, row_number() OVER (PARTITION BY run_id ORDER BY entry_index)
        - row_number() OVER (PARTITION BY run_id, pnl > 0 ORDER BY entry_index) AS island
    FROM {{recorded_trades}} WHERE pnl IS NOT NULL
), spells AS (
    SELECT run_id, won, count(*) AS length, sum(pnl) AS total, max(entry_index) AS last_index
    FROM islands GROUP BY run_id, won, island
)
SELECT run_id, count(*) AS streaks, coalesce(max(length) FILTER (won), 0) AS longest_wins,
    coalesce(max(length) FILTER (NOT won), 0) AS longest_losses,
    coalesce(min(total) FILTER (NOT won), 0)::DOUBLE AS worst_streak_pnl,
    arg_max(if(won, length, -length), last_index) AS current_streak
FROM spells GROUP BY run_id
