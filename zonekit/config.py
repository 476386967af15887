"""Run parameters for the buffer refresh and the spatial join.

Everything the refresh treats as a constant lives here, so a run is a pure
function of its input tables and one frozen ``RefreshConfig``.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

# The projected coordinate system (Oregon North, feet) that the buffer table
# and the asset layers are drawn in; staged layers arrive without it.
TARGET_SRID = 2913

# Text values the refresh matches on, as stored in the source systems.
COUNTY_PROJECT_TYPE = "County Road"
STORM_PROJECT_TYPE = "Priority Storm"
PUMP_STATION = "Pump Station"
FORCE_MAIN = "Force Main"
SANITARY = "Sanitary"
STORM = "Storm"
HIGH_PRIORITY = "HIGH"
LOW_PRIORITY = "LOW"

# Defaults written when a buffer meets nothing: the clean rating code and the
# labels for a missing maintainer or material.
NO_RATING = "0000"
UNKNOWN_MAINTAINER = "Unknown"
UNKNOWN_MATERIAL = "UNK"

# Detail report names, in the order of the four link columns.
REPORT_NAMES = (
    ("sani_line_report", "SaniLineDetail"),
    ("sani_structure_report", "SaniStructureDetail"),
    ("storm_line_report", "StormLineDetail"),
    ("storm_structure_report", "StormStructureDetail"),
)
DEFAULT_REPORT_ROOT = "https://example.org/reports?/"

DEFAULT_AS_OF = datetime(2026, 7, 1, 0, 0, 0)


@dataclass(frozen=True)
class GridSpec:
    """How the spatial join partitions the plane.

    Coordinates are compared as fixed-point integers (``scale`` units per foot)
    so that touching and collinear cases are decided exactly.  Each left-side
    shape is placed on the finest grid level where it covers at most
    ``max_cells`` cells; level ``k`` has cells ``cell_size * coarsen**k`` feet
    wide, and the cells of the last level are the quarters of the whole plane, so
    that a shape of any extent has few.  The right side is cut on every level the
    left side uses.

    The left side is broadcast when its estimated size is at most
    ``broadcast_bytes``; otherwise both sides are shuffled on their cell.  A cell
    that holds more than ``cell_rows`` of the right side's rows is split into parts of
    about that many, so that a dense cell is processed by many tasks.
    """

    cell_size: float = 1000.0
    coarsen: int = 8
    levels: int = 4
    max_cells: int = 64
    scale: int = 1000
    broadcast_bytes: int = 64 * 1024 * 1024
    cell_rows: int = 20_000

    def cell_units(self, level: int) -> int:
        if level == self.levels - 1:
            return 1 << 62
        return int(round(self.cell_size * self.scale)) * (self.coarsen**level)


@dataclass(frozen=True)
class RefreshConfig:
    """Parameters of one refresh run.

    ``as_of`` stands in for the current time, so a rerun
    with the same inputs gives the same table.  Look-backs are whole years and
    are applied as calendar intervals (29 February clamps to the 28th).
    """

    as_of: datetime = DEFAULT_AS_OF
    inspection_years: int = 5
    request_years: int = 5
    target_srid: int = TARGET_SRID
    report_root: str = DEFAULT_REPORT_ROOT
    report_names: tuple = REPORT_NAMES
    county_type: str = COUNTY_PROJECT_TYPE
    storm_type: str = STORM_PROJECT_TYPE
    grid: GridSpec = field(default_factory=GridSpec)

    def with_as_of(self, as_of: datetime) -> "RefreshConfig":
        return replace(self, as_of=as_of)
