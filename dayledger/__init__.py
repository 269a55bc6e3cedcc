"""Restatable daily summaries of order-event logs, built on Spark.

An order-event log receives retries, status updates and late arrivals.  This
package turns such a log into a daily summary per business date and status
that can be recomputed at any time: a lookback window is re-summarized as the
log knew it at the end of the process date, and that window replaces the
same days in every published copy (Parquet, CSV, a relational table).

Layout:

* ``dayledger.functions`` -- column expressions: strict date and timestamp
  typing, exact money totals, text rendering.
* ``dayledger.model`` -- schemas and the processing window value.
* ``dayledger.operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``dayledger.sources`` / ``dayledger.sinks`` -- readers and writers.
* ``dayledger.plans`` -- end-to-end jobs and reports over a folder of tables.
* ``dayledger.streaming`` -- the same jobs driven by a stream of deliveries.
"""

from dayledger.model import ProcessingWindow, parse_lookback, parse_process_date

__all__ = ["ProcessingWindow", "parse_lookback", "parse_process_date"]
