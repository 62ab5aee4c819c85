"""tsfleet: time-series analytics and forecasting over many series at once, on Spark.

Every operator takes and returns a DataFrame. A series is identified by key
columns (``area_code`` for the air-quality tables) and ordered by a time column.
"""

__version__ = "0.1.0"
