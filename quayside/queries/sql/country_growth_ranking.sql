WITH figures AS (
    SELECT country_code, year, per_capita::DECIMAL(22, 4) AS gdp_per_capita
    FROM {{ per_capita }}
    WHERE population_total > 0
)
SELECT this.*, (rank() OVER (PARTITION BY this.year ORDER BY this.gdp_per_capita DESC))::INT AS year_rank,
    100 * (this.gdp_per_capita - earlier.gdp_per_capita) / nullif(earlier.gdp_per_capita, 0) AS growth_pct
FROM figures AS this
LEFT JOIN figures AS earlier ON earlier.country_code = this.country_code AND earlier.year = this.year - 1
