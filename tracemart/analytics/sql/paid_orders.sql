-- uses: fact_orders
SELECT *, (total_paid::DECIMAL(30, 2) * 100)::HUGEINT AS cents FROM fact_orders WHERE total_paid > 0
