-- The normal equations of two centred regressors, solved by Cramer's rule.
WITH training AS (
    SELECT score AS y, experience_years AS x, (age BETWEEN 25 AND 35)::INTEGER AS b
    FROM applications JOIN candidates c ON c.id = candidate_id
    WHERE score > 30 AND score < 100 AND experience_years IS NOT NULL AND age IS NOT NULL
), moments AS (
    SELECT count(*) AS training_rows, avg(x) AS mean_x, avg(b) AS mean_b, avg(y) AS mean_y,
        var_pop(x) AS xx, var_pop(b) AS bb, var_pop(y) AS yy,
        covar_pop(x, b) AS xb, covar_pop(x, y) AS xy, covar_pop(b, y) AS yb
    FROM training
), weights AS (
    SELECT *, if(xx * bb - xb * xb > 1e-12, xx * bb - xb * xb, NULL) AS determinant,
        (xy * bb - yb * xb) / determinant AS per_year,
        (yb * xx - xy * xb) / determinant AS age_bonus
    FROM moments
)
SELECT training_rows, mean_y - per_year * mean_x - age_bonus * mean_b AS intercept, per_year, age_bonus,
    sqrt(abs(yy - per_year * xy - age_bonus * yb)) AS rmse
FROM weights
