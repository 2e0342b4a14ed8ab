"""Readers: the readings table, the sensor catalog, landed snapshot files and
the catalog's GML document."""

from arcflow.sources.readings import read_catalog, read_feed_files, read_readings, read_pairs
from arcflow.sources.snapshots import (
    arc_elements,
    parse_snapshot_bodies,
    read_landing_folder,
    scan_snapshots,
    snapshot_files,
    snapshot_status,
)
from arcflow.sources.gml import gml_catalog_scan

__all__ = [
    "read_catalog",
    "read_feed_files",
    "read_readings",
    "read_pairs",
    "arc_elements",
    "parse_snapshot_bodies",
    "read_landing_folder",
    "scan_snapshots",
    "snapshot_files",
    "snapshot_status",
    "gml_catalog_scan",
]
