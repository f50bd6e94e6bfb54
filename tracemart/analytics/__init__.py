"""Analytics on the order fact table and the monthly mart: trends, seasonality, distributions and estimates."""
