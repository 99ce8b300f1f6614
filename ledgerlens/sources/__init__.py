"""Table schemas, readers and writers."""

from .schemas import SCHEMAS, COMPANY_COLUMNS, ROUND_COLUMNS
from .sinks import latest_version, publish, read_latest, warehouse_path, write_table
from .tables import import_csv, read_table, read_tables, scan_csv, scan_csv_zip, scan_table, table_path, table_paths

__all__ = [
    "SCHEMAS",
    "COMPANY_COLUMNS",
    "ROUND_COLUMNS",
    "import_csv",
    "latest_version",
    "publish",
    "read_latest",
    "read_table",
    "read_tables",
    "scan_csv",
    "scan_csv_zip",
    "scan_table",
    "table_path",
    "table_paths",
    "warehouse_path",
    "write_table",
]
