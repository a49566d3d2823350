SELECT * FROM {{ landed_rates }}
