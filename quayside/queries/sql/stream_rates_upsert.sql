SELECT * FROM {{ rates_warehouse_upsert }}
