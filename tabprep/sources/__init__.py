"""Reading and writing tables: Parquet tables by name, CSV exports and parts,
and the shared folder where jobs keep what they write."""

from tabprep.sources.csv import read_csv, read_csv_parts, write_csv
from tabprep.sources.storage import checkpoint_table, new_output_path, shared_dir
from tabprep.sources.tables import SURVEY_SCHEMA, read_table

__all__ = [
    "SURVEY_SCHEMA",
    "checkpoint_table",
    "new_output_path",
    "read_csv",
    "read_csv_parts",
    "read_table",
    "shared_dir",
    "write_csv",
]
