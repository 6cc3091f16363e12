"""Sources and sinks: declared schemas, raw readers (Parquet, CSV, XML, XLSX) and
the versioned table store used for staging and warehouse tables."""

from strata.sources.tables import Sources, read_table

__all__ = ["Sources", "read_table"]
