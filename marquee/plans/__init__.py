"""The jobs of the warehouse: builders, views, reports and pipelines."""
