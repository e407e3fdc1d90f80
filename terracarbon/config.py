"""Parameters of the carbon accounting method.

Every constant of the method is a field of a frozen dataclass so that a run
can change it without touching code.  The defaults are the values of the
county inventory this library was written for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

# Farm classes of the raw survey, exactly as delivered.
RAW_SURVEY_CLASSES = (
    "Barren / Fallow",
    "Fodder",
    "Greenhouse",
    "Irrigated Pasture",
    "Orchard",
    "Pastureland",
    "Row Crop",
    "Vineyard",
)

# Text that the survey uses for "no value".
NULL_TOKENS = ("", " ", "NoData", "NA")

# The seven farm classes reported as working lands.
FARM_CLASSES = (
    "Fallow",
    "Fodder",
    "Greenhouse",
    "Orchard",
    "Pastureland",
    "Row Crop",
    "Vineyard",
)

# Farm classes of the earlier (legacy) inventory method.
LEGACY_FARM_CLASSES = ("Agriculture", "Fodder", "Greenhouse", "Orchard", "Row Crop", "Vineyard")

# Land-class aliases applied after the survey overlay.
CLASS_ALIASES = {
    "Barren / Fallow": "Fallow",
    "Wetland": "Riparian/Wetland",
    "Irrigated Pasture": "Fodder",
}

SURVEY_YEARS = (2012, 2016, 2019)

# Label of the all-class rows in the long working-lands series.
ALL_CLASSES = "total_allclasses"
ALL_CLASSES_DISPLAY = "Total (all classes)"
TOTAL = "Total"

# Long-series measure names and the panel columns they come from.
SERIES_MEASURES = (
    ("acres", "acres"),
    ("abvgc", "aboveground_t_c"),
    ("soilc", "soil_t_c"),
    ("noemit", "n2o_t_co2e"),
    ("net", "total_stock_t_c"),
)

# Classes exported in the wide series, as column suffixes, in column order.
WIDE_CLASSES = (
    "fallow",
    "fodder",
    "greenhouse",
    "orchard",
    "pastureland",
    "row_crop",
    "vineyard",
    "rangeland",
)


@dataclass(frozen=True)
class Factors:
    """Unit factors of the inventory."""

    pixel_m2: float = 900.0
    pixel_ha: float = 0.09
    acre_m2: float = 4047.0
    # Acres per pixel used by the fertilizer formula (kept apart from 900/4047 on purpose).
    n_acres_per_pixel: float = 0.222395
    n2o_loss_share: float = 0.0175
    n2o_gwp: float = 298.0
    tonnes_per_lb: float = 0.000453592
    soil_g_per_tonne: float = 1_000_000.0
    # 1 gives tonnes of carbon; the legacy method used 3.67 (t CO2e).
    stock_multiplier: float = 1.0
    # Urban tree carbon added to Developed, t C per acre.
    urban_tree_t_co2e_per_acre: float = 114.8730627
    co2_per_c: float = 3.67


LEGACY_FACTORS = Factors(n2o_loss_share=0.01, stock_multiplier=3.67)


@dataclass(frozen=True)
class RangelandParams:
    """Blend of grassland and shrubland stocks used for rangeland."""

    inventory_year: int = 2016
    grassland_weight: float = 234716.086
    total_weight: float = 586047.0
    acres_by_year: tuple = ((2012, 584125.0), (2016, 586047.0), (2019, 573678.0))


@dataclass(frozen=True)
class LambertConformalConic:
    """Two-parallel Lambert conformal conic on an ellipsoid, output in US survey feet."""

    lat0: float = 33.5
    lon0: float = -118.0
    lat1: float = 35.4666666666667
    lat2: float = 34.0333333333333
    false_easting_m: float = 2000000.0001016
    false_northing_m: float = 500000.0001016
    a: float = 6378137.0
    inv_f: float = 298.257222101
    metres_per_unit: float = 1200.0 / 3937.0

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - e * e * math.sin(phi) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    @property
    def constants(self) -> tuple[float, float, float]:
        """(n, a*F, rho0) of the cone, computed once on the driver."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = math.log(m1 / m2) / math.log(t1 / t2)
        big_f = m1 / (n * t1**n)
        rho0 = self.a * big_f * t0**n
        return n, self.a * big_f, rho0


DEFAULT_FACTORS = Factors()
DEFAULT_PROJECTION = LambertConformalConic()
