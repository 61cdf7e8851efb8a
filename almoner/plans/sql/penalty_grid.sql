-- A hundred penalties per model.
-- uses: training_values
WITH terms AS (
    SELECT model_name, count(*) AS n, abs(covar_pop(x, y)) / stddev_pop(x) AS pull
    FROM training_values GROUP BY model_name, term_name HAVING min(x) < max(x) AND min(y) < max(y)
), tops AS (
    SELECT model_name, max(pull) / if(model_name = 'amount', 0.6, 1) AS top,
           if(max(n) < if(model_name = 'amount', 6, 24), 1e-2, 1e-4) AS depth
    FROM terms GROUP BY model_name
)
SELECT model_name, step::INTEGER AS step, top * pow(depth, step / 99) AS penalty
FROM (SELECT *, unnest(range(100)) AS step FROM tops)
