"""Sources and sinks: raw CSV loads, table-order capture, document scans and the versioned table store."""
from marketlake.sources.documents import document_map, scan_documents
from marketlake.sources.tables import ROW, ParquetFolder, TableStore, ensure_table_order, new_version, with_table_order

__all__ = [
    "ROW",
    "ParquetFolder",
    "TableStore",
    "document_map",
    "ensure_table_order",
    "new_version",
    "scan_documents",
    "with_table_order",
]
