"""Helpers for inspecting a job's output files."""

from pathlib import Path

import pyarrow.parquet as pq


def list_data_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def max_rows_per_file(directory):
    return max(pq.read_metadata(file).num_rows for file in list_data_files(directory))


def diff_folders(before, after):
    """Compare two file listings and return the directories with added files and those with removed files."""
    return {file.parent for file in set(after) - set(before)}, {
        file.parent for file in set(before) - set(after)
    }
