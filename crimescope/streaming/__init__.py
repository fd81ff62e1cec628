"""Incremental versions of the reports over incident files as they arrive.

Every job reads a landing folder with Structured Streaming's file source,
keeps its progress in a checkpoint folder (so a restart resumes without
losing or repeating input), and runs either continuously or until the files
present are processed (``available_now=True``).

Outputs:

* Row streams (typed copy, deduplicated lines, closed daily windows) go to
  Parquet file sinks, whose commit log makes each batch visible whole and
  exactly once.
* Running reports (shares, counts, station load) are written per batch into
  ``epoch=<batch id>/attempt=<n>`` folders through ``foreachBatch``; a re-run
  of a batch after a failure writes another attempt with the same rows, and
  ``read_latest`` / ``read_upserts`` give the current report.
"""
