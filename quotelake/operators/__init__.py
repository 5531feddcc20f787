"""DataFrame -> DataFrame operators: deduplication, dimension lookups,
metrics, rankings, series, search, reshaping and quality reports."""
