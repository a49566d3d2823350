"""Small statistical models of the warehouse's data, trained and applied with Spark."""
