"""fleetmeter: Spark-native analytics for equipment hour-meter (SMU) readings.

The package merges cumulative meter readings from several source feeds, cleans
them, and derives per-machine usage figures. Every job is a chain of
``DataFrame -> DataFrame`` transformations built from Spark SQL expressions, so
Catalyst plans, prunes and pushes filters down, and the work scales with the
cluster.

Subpackages:

- ``fleetmeter.sources``: declared schemas, table readers, feed extraction, sinks.
- ``fleetmeter.functions``: column expressions (text, numbers, time, digests).
- ``fleetmeter.operators``: reusable transformations (deduplication, series,
  usage windows, cleaning, reports, data-quality views, identities, sketches).
- ``fleetmeter.plans``: end-to-end jobs that read tables and write results.
- ``fleetmeter.streaming``: Structured Streaming versions of the ingest jobs.
"""

from fleetmeter.settings import UsageSettings, DEFAULT_SETTINGS

__all__ = ["UsageSettings", "DEFAULT_SETTINGS"]
