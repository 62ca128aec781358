"""Readers for raw drops and for catalog tables over raw files."""

from dropline.sources.raw import (
    DropTables,
    LandingFolders,
    drop_dates,
    rows_of_drop,
    rows_up_to,
    snapshot_as_of,
)

__all__ = ["DropTables", "LandingFolders", "drop_dates", "rows_of_drop", "rows_up_to", "snapshot_as_of"]
