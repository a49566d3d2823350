"""Load and monitor a warehouse of currency rates and country indicators with PySpark."""
