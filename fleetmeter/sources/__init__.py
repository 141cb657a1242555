"""Table readers, feed extraction and sinks."""

from fleetmeter.sources.tables import TableLocation, read_table, read_readings, table_location
from fleetmeter.sources.sinks import replace_table, read_current

__all__ = [
    "TableLocation",
    "read_table",
    "read_readings",
    "table_location",
    "replace_table",
    "read_current",
]
