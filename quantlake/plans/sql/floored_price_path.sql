-- Brute-force recurrence level_i = max(1.0, level_(i-1) + delta_i), start at the
-- instrument's base price or 100.0, walked step by step with a recursive query.
WITH RECURSIVE ordered AS (
    SELECT s.symbol, s.step_seq, s.delta,
           row_number() OVER (PARTITION BY s.symbol ORDER BY s.step_seq) AS i,
           coalesce(CASE WHEN isnan(ins.base_price) THEN NULL ELSE ins.base_price END, 100.0) AS start
    FROM price_steps s LEFT JOIN instruments ins ON ins.symbol = s.symbol
),
walk AS (
    SELECT symbol, step_seq, i, greatest(1.0, start + delta) AS level FROM ordered WHERE i = 1
    UNION ALL
    SELECT o.symbol, o.step_seq, o.i, greatest(1.0, w.level + o.delta)
    FROM walk w JOIN ordered o ON o.symbol = w.symbol AND o.i = w.i + 1
)
SELECT symbol, step_seq, level FROM walk
