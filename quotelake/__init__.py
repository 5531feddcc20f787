"""quotelake: daily equity price analytics on Apache Spark.

Vendor bar deliveries are landed as a day-partitioned CSV layer (Bronze),
enriched with calendar columns and rolling price metrics into a
decade-partitioned Parquet layer (Silver), and published as a curated serving
table (Gold) that answers dashboard questions: top and bottom performers,
sector averages, price and volume series, ticker search and data-quality
reports.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst plans, prunes and distributes
the work.  I/O sits at the edges in :mod:`quotelake.sources`; end-to-end jobs
that read a folder of tables live in :mod:`quotelake.plans`.
"""

__version__ = "0.1.0"
