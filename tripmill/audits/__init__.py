"""Data quality reports on deliveries, cleaning and the warehouse."""
