"""Spark pipeline for household appliance power readings.

Readings land in a bronze table under a contract, monthly minutes of
continuous use are rebuilt into a silver table, and the latest month is
reported. Around that core sit checks against ratings and operating hours,
data-quality reports and streaming ingest. Every job is a chain of DataFrame
operations that Spark partitions and shuffles; nothing is gathered on the
Spark driver.
"""

__version__ = "0.1.0"
