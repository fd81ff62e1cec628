"""crimescope: Spark jobs for city crime-incident analysis.

The package loads raw incident, census-block, income and police-station
records, types and cleans them, and answers questions about when, where and
how far from help incidents happen.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole job and the work is
spread over the cluster.

Sub-packages:
    functions  column expressions (date and number parsing, part of day,
               great-circle distance, GeoJSON line handling)
    sources    loaders for the raw tables and the Parquet sink
    operators  reusable operators (hinted joins, nearest station, top-k,
               profiling, sketches, k-means, deduplication, upserts)
    plans      the reports, each built from loaders and operators
    streaming  incremental versions of the reports over arriving files
    jobs       one function per report taking (spark, folder of raw tables)
"""
