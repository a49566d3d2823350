WITH wide AS {{ indicators_pivot }}
SELECT wide.* REPLACE (if(stored.year IS NULL, wide.country_name, stored.country_name) AS country_name),
    {{ as_of }} AS loaded_at
FROM wide LEFT JOIN prod_indicators AS stored USING (country_code, year)
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM prod_indicators ANTI JOIN wide USING (country_code, year)
