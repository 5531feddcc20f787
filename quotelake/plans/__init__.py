"""End-to-end jobs that take a SparkSession and a folder of source tables.

Each job reads the tables it needs with pinned schemas, composes operators
from :mod:`quotelake.operators`, and returns a lazy DataFrame (jobs that
land or publish data write first and return what they wrote, read back).
"""
