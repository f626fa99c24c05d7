"""mateflow: production, sales and data-quality analytics for a yerba mate farm on Apache Spark.

The library follows produce from lot to harvest, delivery and sale. It loads the farm's tables with
declared schemas, checks them, reports on them and keeps derived tables up to date, in batch or on
Structured Streaming. Every job is a plain function over DataFrames; Catalyst plans the work.
"""

__version__ = "0.1.0"
