-- uses: delivered_kpis
SELECT * EXCLUDE (customer_state) FROM delivered_kpis WHERE customer_state IS NULL
