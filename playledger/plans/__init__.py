"""The warehouse build: star schema, data quality report, insights, revenue and the acceptance audit."""
