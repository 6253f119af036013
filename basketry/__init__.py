"""basketry: sales analytics for a grocery wholesaler, written as Spark DataFrame jobs.

The library turns the raw packed customer export into six normalized tables, and answers
reports, dashboard datasets, data-quality checks, approximate summaries, models and streaming
aggregates over the normalized tables.  Every public function takes and returns lazy
DataFrames built from Spark's own expressions, so Catalyst plans and distributes the work.
"""

from basketry.session import build_session, checkpoint_root, work_path
from basketry.sources.tables import SalesTables, load_tables

__all__ = ["SalesTables", "build_session", "checkpoint_root", "load_tables", "work_path"]
