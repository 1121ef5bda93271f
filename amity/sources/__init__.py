"""Readers, parsers, writers and output-folder conventions."""

from amity.sources.tables import TABLE_COLUMNS, read_table
from amity.sources.storage import (
    OUTPUT_DIR_CONF, output_root, job_folder, run_folder, publish_version,
    read_latest_version, record, committed_path, write_round,
)

__all__ = [
    "TABLE_COLUMNS", "read_table", "OUTPUT_DIR_CONF", "output_root", "job_folder", "run_folder",
    "publish_version", "read_latest_version", "record", "committed_path", "write_round",
]
