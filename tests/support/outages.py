"""Inject write failures and detect file changes."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch


@contextmanager
def failing_writes(table, committed=False):
    """Make each `LoadPartitionedTable` write store its rows, then fail before or after commit."""
    original_write = table.write

    def write_and_fail(load_id, rows):
        original_write(load_id, rows)
        if not committed:
            Path(table.folder(load_id), "_SUCCESS").unlink()
        raise OSError("storage went away")

    with patch.object(table, "write", write_and_fail):
        yield


def get_file_mtimes(directory):
    """Return the modification time of every file under `directory`, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
