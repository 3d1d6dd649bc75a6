"""fundlens: listed-company fundamentals and payouts as Spark jobs.

The package turns captured pages of a quotes site into typed company, dividend
and error tables, and runs reports over stored company and fund snapshots:
payout metrics, an income screen, category summaries, history and data-quality
checks.  Every job takes and returns Spark DataFrames; modules are grouped as

* ``sources``   -- declared schemas, readers and run-partitioned writers
* ``functions``  -- column-level cleaning (numbers, dates, labels, rounding)
                   and the page extractor that runs inside Arrow batches
* ``operators``  -- relational jobs (extraction, matching, metrics, reports,
                   history, quality checks, analytics)
* ``plans``      -- end-to-end jobs that write the store (ingest, backfill,
                   resume, ingest-then-report)
* ``streaming``  -- Structured Streaming variants over the same logic
"""

__version__ = "0.1.0"
