"""End-to-end jobs: read the input tables, run the operators, write results.

Every job takes a Spark session and the folder holding the input tables
(``<name>.parquet``) and returns the resulting DataFrame. Jobs that write a
table return it read back from where it was written.
"""
