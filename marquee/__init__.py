"""marquee: a Spark-native film box-office warehouse.

Loads daily revenue reports and film metadata documents, enriches new titles
from a metadata lookup service, builds a star schema (films, genres, people,
distributors, daily revenue, ratings) and reports revenue and ratings through
analytic views, dashboards, data-quality reports and streaming jobs.

Everything is expressed with the DataFrame API so Catalyst and adaptive query
execution plan the work; Python runs only where a job needs it (live lookups,
per-key streaming state, model fitting on partitions).
"""

__version__ = "0.1.0"
