"""Loading the archive: Parquet tables, the CSV dialect, and typed ingestion with quarantine."""

from paddock.sources.archive import Archive, TABLES

__all__ = ["Archive", "TABLES"]
