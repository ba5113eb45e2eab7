"""seriesmart: economic time-series ingestion and marts as Spark DataFrame jobs.

Observations ``(series_id, obs_date, value)`` flow from recorded API responses,
landed JSON history files and daily extracts into an enriched history, a date
dimension, a fact table and a monthly mart, checked by declarative data-quality
rules.  Every step is a ``DataFrame -> DataFrame`` function; jobs in
:mod:`seriesmart.plans` compose them and write tables at the edges.
"""

__version__ = "0.1.0"
