"""rankline: Spark DataFrame analytics for ranked lists published in editions.

A list series (for example a twice-yearly performance ranking of computer systems)
is delivered as one file per edition.  The files drift in their headers and hold
dirty cells, repeated records and systems listed twice.  rankline loads all
editions of all series into one long table and computes, as Spark plans that run
over every edition at once:

* classification of processors, accelerators, manufacturers and interconnects by
  ordered pattern rules (``rankline.functions``),
* first-record deduplication of systems per edition file and the vendor cohort,
* per-edition counts, top-k tables, shares, growth and churn between consecutive
  editions (``rankline.operators``),
* ingestion, validation and refresh of new deliveries (``rankline.sources``),
* composite jobs that write the report datasets (``rankline.plans``) and
  incremental versions of the main measures (``rankline.streaming``).
"""

from rankline.sources.tables import ListData, load_list_data

__all__ = ["ListData", "load_list_data"]
