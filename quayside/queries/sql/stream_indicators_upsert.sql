SELECT * FROM {{ indicators_warehouse_upsert }}
