-- uses: seller_monthly_sales
SELECT seller_id, count(*) AS month_count, min(year_month) AS first_month, max(year_month) AS last_month,
    if(count(*) >= 3, covar_pop(sales, x) / var_pop(x), NULL) AS slope,
    avg(sales) - slope * avg(x) AS intercept
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY year_month) - 1 AS x FROM seller_monthly_sales)
GROUP BY seller_id
