"""Geographic expressions: Quebec Lambert to latitude/longitude, and
great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GRS80 ellipsoid.
_A = 6378137.0
_F = 1.0 / 298.257222101
_E2 = _F * (2.0 - _F)
_E = math.sqrt(_E2)

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8


class LambertConic:
    """Lambert conformal conic with two standard parallels on GRS80, inverted
    in closed form with the conformal-latitude series (Snyder 1987, ch. 15),
    so it needs no iteration."""

    def __init__(self, lat1: float, lat2: float, lat0: float, lon0: float,
                 false_easting: float = 0.0, false_northing: float = 0.0):
        phi1, phi2, phi0 = (math.radians(v) for v in (lat1, lat2, lat0))
        m1, m2 = self._m(phi1), self._m(phi2)
        t1, t2, t0 = self._t(phi1), self._t(phi2), self._t(phi0)
        self.n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        self.big_f = m1 / (self.n * t1 ** self.n)
        self.rho0 = _A * self.big_f * t0 ** self.n
        self.lon0 = math.radians(lon0)
        self.x0, self.y0 = false_easting, false_northing
        e2, e4, e6, e8 = _E2, _E2 ** 2, _E2 ** 3, _E2 ** 4
        self.c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
        self.c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
        self.c6 = 7 * e6 / 120 + 81 * e8 / 1120
        self.c8 = 4279 * e8 / 161280

    @staticmethod
    def _m(phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - _E2 * math.sin(phi) ** 2)

    @staticmethod
    def _t(phi: float) -> float:
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - _E * s) / (1 + _E * s)) ** (_E / 2)

    def forward(self, lat: float, lon: float) -> tuple[float, float]:
        """Degrees to metres, in Python; used to check the inverse."""
        phi = math.radians(lat)
        rho = _A * self.big_f * self._t(phi) ** self.n
        theta = self.n * (math.radians(lon) - self.lon0)
        return self.x0 + rho * math.sin(theta), self.y0 + self.rho0 - rho * math.cos(theta)

    def _polar(self, x: Column, y: Column) -> tuple[Column, Column]:
        dx = x - F.lit(self.x0)
        dy = F.lit(self.rho0) - (y - F.lit(self.y0))
        sign = 1.0 if self.n > 0 else -1.0
        rho = F.lit(sign) * F.sqrt(dx * dx + dy * dy)
        theta = F.atan2(F.lit(sign) * dx, F.lit(sign) * dy)
        return rho, theta

    def _chi(self, rho: Column) -> Column:
        """Conformal latitude from the polar radius."""
        t = F.pow(rho / F.lit(_A * self.big_f), F.lit(1.0 / self.n))
        return F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)

    def _degrees(self, chi: Column, theta: Column) -> tuple[Column, Column]:
        phi = (
            chi
            + F.lit(self.c2) * F.sin(F.lit(2.0) * chi)
            + F.lit(self.c4) * F.sin(F.lit(4.0) * chi)
            + F.lit(self.c6) * F.sin(F.lit(6.0) * chi)
            + F.lit(self.c8) * F.sin(F.lit(8.0) * chi)
        )
        lam = theta / F.lit(self.n) + F.lit(self.lon0)
        return F.degrees(phi), F.degrees(lam)

    def inverse(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Metres to (latitude, longitude) in degrees, as Column expressions.
        ``x`` and ``y`` are repeated inside; pass plain columns, or use
        ``inverse_columns`` for derived ones."""
        rho, theta = self._polar(x, y)
        return self._degrees(self._chi(rho), theta)

    def inverse_columns(self, df: DataFrame, x: Column, y: Column, lat: str, lon: str) -> DataFrame:
        """Add ``lat``/``lon`` degrees computed from metre columns ``x``/``y``.

        Each intermediate (the parsed input, the polar coordinates, the
        conformal latitude) is its own projection, so it is computed once per
        row instead of being copied into every place that uses it."""
        tmp = ["_lcc_x", "_lcc_y", "_lcc_rho", "_lcc_theta", "_lcc_chi"]
        df = df.withColumns({"_lcc_x": x, "_lcc_y": y})
        rho, theta = self._polar(F.col("_lcc_x"), F.col("_lcc_y"))
        df = df.withColumns({"_lcc_rho": rho, "_lcc_theta": theta})
        df = df.withColumn("_lcc_chi", self._chi(F.col("_lcc_rho")))
        out_lat, out_lon = self._degrees(F.col("_lcc_chi"), F.col("_lcc_theta"))
        return df.withColumns({lat: out_lat, lon: out_lon}).drop(*tmp)


# EPSG:32198, NAD83 / Quebec Lambert: standard parallels 60 and 46 degrees
# north, origin 44 N 68.5 W, no false easting or northing.
QUEBEC_LAMBERT = LambertConic(lat1=60.0, lat2=46.0, lat0=44.0, lon0=-68.5)


def lambert_to_wgs84(x: Column, y: Column) -> tuple[Column, Column]:
    """Quebec Lambert metres to (latitude, longitude) degrees; NAD83 is taken
    as WGS84, good to a metre or two."""
    return QUEBEC_LAMBERT.inverse(x, y)


def with_wgs84(df: DataFrame, x: Column, y: Column, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """``df`` with ``lat``/``lon`` degrees from Quebec Lambert metres ``x``/``y``,
    each intermediate computed once per row."""
    return QUEBEC_LAMBERT.inverse_columns(df, x, y, lat, lon)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
