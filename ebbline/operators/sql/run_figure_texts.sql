-- The figures of each run in `profits` as a map of texts. Each is rounded as a fraction, ties to even.
WITH fractions AS (
    SELECT run, trades, winners, losers, total_pnl, unnest([
        {name: 'win_rate', top: 1000::HUGEINT * winners, bottom: trades::HUGEINT},
        {name: 'total_pnl', top: ((gained + lost) * 100)::HUGEINT, bottom: 1},
        {name: 'avg_pnl', top: ((gained + lost) * 100)::HUGEINT, bottom: nullif(priced, 0)},
        {name: 'gross_profit', top: (gained * 100)::HUGEINT, bottom: 1},
        {name: 'gross_loss', top: (lost * 100)::HUGEINT, bottom: 1},
        {name: 'profit_factor', top: (gained * 10000)::HUGEINT, bottom: (-lost * 100)::HUGEINT},
        {name: 'avg_winner', top: (gained * 100)::HUGEINT, bottom: greatest(winners, 1)},
        {name: 'avg_loser', top: (lost * 100)::HUGEINT, bottom: greatest(losers, 1)},
        {name: 'largest_winner', top: (largest_winner * 100)::HUGEINT, bottom: 1},
        {name: 'largest_loser', top: (largest_loser * 100)::HUGEINT, bottom: 1},
        {name: 'max_drawdown', top: (max_drawdown * 100)::HUGEINT, bottom: 1},
        {name: 'sharpe', top: (sharpe * 1e12)::HUGEINT, bottom: 10000000000},
        {name: 'sortino', top: (sortino * 1e12)::HUGEINT, bottom: 10000000000}
    ], recursive := true)
    FROM {{run_figures}}
), rounded AS (
    SELECT *, if(top < 0, '-', '') AS sign, abs(top) // nullif(bottom, 0) AS whole, abs(top) - whole * bottom AS rest,
        (whole + (2 * rest > bottom OR 2 * rest = bottom AND whole % 2 = 1)::INT)::BIGINT AS units
    FROM fractions
), printed AS (
    SELECT *, CASE
        WHEN name = 'win_rate' THEN format('{}.{}%', units // 10, units % 10)
        WHEN bottom = 0 THEN 'inf'
        WHEN name IN ('profit_factor', 'sharpe', 'sortino')
            THEN coalesce(format('{}{}.{:02d}', sign, units // 100, units % 100), 'nan')
        ELSE '$' || coalesce(format('{}{:,}.{:02d}', sign, units // 100, units % 100), 'nan')
    END AS shown
    FROM rounded
)
SELECT run, trades, winners, losers, total_pnl, map_from_entries(list((name, shown))) AS texts FROM printed GROUP BY ALL
