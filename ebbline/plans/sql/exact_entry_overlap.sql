-- What `parameter_entry_overlap` estimates, counted exactly.
WITH entries AS MATERIALIZED (SELECT DISTINCT variant AS set_id, symbol, entry_date FROM {{sweep_trades}}),
sizes AS (SELECT set_id, count(symbol) AS size FROM parameter_sets LEFT JOIN entries USING (set_id) GROUP BY ALL),
common AS (
    SELECT a.set_id AS one, b.set_id AS other, count(*) AS size
    FROM entries AS a JOIN entries AS b USING (symbol, entry_date) GROUP BY ALL
)
SELECT a.set_id AS set_a, b.set_id AS set_b, a.size AS entries_a, b.size AS entries_b,
    coalesce(common.size, 0) AS shared_entries, shared_entries / nullif(a.size + b.size - shared_entries, 0) AS overlap
FROM sizes AS a JOIN sizes AS b ON a.set_id < b.set_id LEFT JOIN common ON (one, other) = (a.set_id, b.set_id)
