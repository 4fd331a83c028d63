-- The least squares fit of every mode, by regressing out one variable at a time.
WITH logs AS (
    SELECT mode_code, ln(expenses) AS y, ln(miles) AS m, ln(trips) AS t
    FROM ${row_figures}
    WHERE mode_code IS NOT NULL AND expenses > 0 AND miles > 0 AND trips > 0
), partialled AS (
    SELECT *, m - t * regr_slope(m, t) OVER (PARTITION BY mode_code) AS m_alone,
              t - m * regr_slope(t, m) OVER (PARTITION BY mode_code) AS t_alone
    FROM logs
), fitted AS (
    SELECT *, regr_slope(y, m_alone) OVER (PARTITION BY mode_code) AS miles_coef,
              regr_slope(y, t_alone) OVER (PARTITION BY mode_code) AS trips_coef,
              y - miles_coef * m - trips_coef * t AS rest
    FROM partialled
    QUALIFY count(*) OVER (PARTITION BY mode_code) >= 20
)
SELECT mode_code, count(*) AS row_count, avg(rest) AS intercept, miles_coef, trips_coef, stddev_pop(rest) AS rmse
FROM fitted
GROUP BY ALL
