-- uses: delivered_kpis
SELECT * EXCLUDE (month) FROM delivered_kpis WHERE customer_state IS NOT NULL
