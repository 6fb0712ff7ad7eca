"""Grids, detector presets and product metadata.

A grid axis is a regular set of bins ``lo + i * width`` for ``i`` in ``0..n``.
The bins are right-closed, ``(a, b]``, except the first, which also holds its
lower edge.  Axes are small driver-side values; they turn into ``Column``
expressions in :mod:`lightmaps.functions.binning` and never become data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Axis:
    """One regular binning axis: ``n`` bins of ``width`` starting at ``lo``."""

    lo: float
    width: float
    n: int

    @classmethod
    def span(cls, lo: float, hi: float, width: float) -> "Axis":
        """Axis covering ``[lo, hi]``; the last edge may overshoot ``hi``.

        The bin count is ``ceil((hi - lo) / width)``, so a range that is not a
        multiple of the width gains one more bin rather than losing its tail.
        """
        n = int(math.ceil(round((hi - lo) / width, 9)))
        return cls(float(lo), float(width), n)

    @property
    def hi(self) -> float:
        """The real last edge, ``lo + n * width``."""
        return self.lo + self.n * self.width

    def edge(self, i: int) -> float:
        return self.lo + i * self.width

    def centre(self, i: int) -> float:
        return self.lo + i * self.width + self.width / 2


@dataclass(frozen=True)
class Grid:
    """A 2-D or 3-D voxel grid; ``z`` is ``None`` for a transverse-only grid."""

    x: Axis
    y: Axis
    z: Axis | None = None

    def axes(self) -> dict[str, Axis]:
        out = {"x": self.x, "y": self.y}
        if self.z is not None:
            out["z"] = self.z
        return out

    def describe(self) -> dict[str, str]:
        """String form stored beside saved moments, to reject mismatched grids."""
        out = {}
        for name, ax in self.axes().items():
            out[f"grid_{name}"] = f"{ax.lo!r}:{ax.width!r}:{ax.n}"
        return out


@dataclass(frozen=True)
class PsfSpec:
    """Radial and depth binning of the point-spread function."""

    ring_width: float = 1.0
    max_distance: float = 500.0
    slice_width: float = 1.0
    gap: float = 10.0

    @property
    def n_rings(self) -> int:
        return int(math.ceil(round(self.max_distance / self.ring_width, 9)))

    @property
    def n_slices(self) -> int:
        return int(math.ceil(round(self.gap / self.slice_width, 9)))

    def slice_names(self) -> list[str]:
        """Column names ``z_m<k>``, ``k`` the slice's upper depth as an integer."""
        names = [f"z_m{int((k + 1) * self.slice_width)}" for k in range(self.n_slices)]
        if len(set(names)) != len(names):
            raise ValueError("slice names collide; use a slice width of at least 1 mm")
        return names


# NEXT-100 S1 grid: 17 x 17 transverse bins of 65.33 mm centred on the PMT
# plane, and 60 drift bins of 20 mm starting at -5 mm.
NEXT100_S1 = Grid(
    x=Axis(-522.665, 65.33, 17),
    y=Axis(-522.665, 65.33, 17),
    z=Axis(-5.0, 20.0, 60),
)

# NEXT-100 S2 grid: 50 x 50 bins of 20 mm; 14 bins of 1 mm around the EL gap.
NEXT100_S2 = Grid(
    x=Axis(-500.0, 20.0, 50),
    y=Axis(-500.0, 20.0, 50),
    z=Axis(-12.0, 1.0, 14),
)

# NEXT-100 S1 grid of the two-step pipeline.
NEXT100_S1_TWO_STEP = Grid(
    x=Axis(-500.0, 20.0, 50),
    y=Axis(-500.0, 20.0, 50),
    z=Axis(0.0, 20.0, 26),
)

# NEW detector grids.
NEW_S1 = Grid(x=Axis(-210.0, 20.0, 21), y=Axis(-210.0, 20.0, 21), z=Axis(0.0, 25.0, 21))
NEW_S2 = Grid(x=Axis(-210.0, 5.0, 84), y=Axis(-210.0, 5.0, 84), z=Axis(-10.0, 10.0, 1))

NEXT100_PSF = PsfSpec(ring_width=1.0, max_distance=500.0, slice_width=1.0, gap=10.0)


@dataclass(frozen=True)
class Detector:
    """Labels written into product metadata; they filter nothing."""

    name: str
    active_radius: str
    el_gap: str
    pitch: str


# Detector labels: name, active radius (mm), EL gap (mm), SiPM pitch (mm).
NEXT100 = Detector("next100", "1000", "10.0", "15")
NEW = Detector("new", "208.0", "6.0", "10")
DEMOPP = Detector("demopp", "74", "5.0", "10")

PMT_PREFIX = "PmtR11410"          # PMT model; prefixes the light-table columns
SIPM_SENSOR = "SIPM"              # sensor label of the PSF product
SIMULATOR_VERSION = "v7_11_00"    # simulator release the campaigns were made with
PSF_ACTIVE_RADIUS = "500.0"       # the PSF product records half the active diameter

NPHOTONS_KEY = "/Generator/ScintGenerator/nphotons"
NUM_EVENTS_KEY = "num_events"


@dataclass(frozen=True)
class LightTableSpec:
    """What a light-table job builds: which campaign, which grid, which signal."""

    signal: str
    campaign: str
    grid: Grid
    detector: Detector = NEXT100
    prefix: str = PMT_PREFIX


S1_SPEC = LightTableSpec("S1", "TPC_S1_LT", NEXT100_S1)
S2_SPEC = LightTableSpec("S2", "TPC_S2_LT", NEXT100_S2)
NEW_S1_SPEC = LightTableSpec("S1", "TPC_S1_LT", NEW_S1, NEW)
NEW_S2_SPEC = LightTableSpec("S2", "TPC_S2_LT", NEW_S2, NEW)
