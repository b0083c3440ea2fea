"""Raw sources: explicit schemas, readers and date columns."""

from riskframe.sources.tables import DATE_COLUMNS, SCHEMAS, SOURCES, Sources, read_table

__all__ = ["DATE_COLUMNS", "SCHEMAS", "SOURCES", "Sources", "read_table"]
