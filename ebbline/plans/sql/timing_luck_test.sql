-- Every return meets every weight that is not zero, under the shift that brings the two together.
WITH steps AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS shifts,
        1e-9 * greatest(sum(abs(market_return)) OVER (PARTITION BY symbol), 1) AS margin
    FROM {{weighted_returns}}
), scores AS (
    SELECT symbol, step.shifts, step.margin, (held.position - step.position + step.shifts) % step.shifts AS shift,
        fsum(step.market_return * held.weight) AS score
    FROM steps AS step JOIN (FROM steps WHERE weight <> 0) AS held USING (symbol) GROUP BY ALL
)
SELECT symbol, shifts, rule_score, favg(score) AS mean_score,
    count(*) FILTER (score >= rule_score - margin) AS as_good, as_good / shifts AS p_value
FROM scores JOIN (SELECT symbol, score AS rule_score FROM scores WHERE shift = 0) USING (symbol)
GROUP BY symbol, shifts, rule_score
