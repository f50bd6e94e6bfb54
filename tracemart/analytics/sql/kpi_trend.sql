-- uses: kpi_points
WITH lines AS (
    SELECT metric, covar_pop(coalesce(observed, 0), position) / var_pop(position) AS slope,
        avg(position) AS mean_position, avg(coalesce(observed, 0)) AS mean_value
    FROM kpi_points
    GROUP BY metric
    HAVING count(*) >= 3
)
SELECT metric, year_month, position, observed, slope, mean_value + slope * (position - mean_position) AS trend
FROM kpi_points
LEFT JOIN lines USING (metric)
