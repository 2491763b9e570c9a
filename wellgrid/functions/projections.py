"""Map projections implemented as Spark SQL expressions.

The formulas follow Snyder, *Map Projections: A Working Manual* (1987). Every public method takes
and returns SQL expressions. The inverse projection computes latitude in two steps, through an
auxiliary value, so that the caller can evaluate that value once per row.
"""

from __future__ import annotations

import numpy as np


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


class SphericalMercator:
    def __init__(self, radius: float):
        self._radius = _double_literal(radius)

    def project(self, longitude: str, latitude: str) -> tuple[str, str]:
        return (
            f"{self._radius} * radians({longitude})",
            f"{self._radius} * ln(tan(pi() / 4 + radians({latitude}) / 2))",
        )

    def longitude(self, x: str, y: str) -> str:
        return f"degrees({x} / {self._radius})"

    def auxiliary(self, x: str, y: str) -> str:
        """Return the isometric latitude."""
        return f"{y} / {self._radius}"

    def latitude(self, auxiliary: str) -> str:
        return f"degrees(2 * atan(exp({auxiliary})) - pi() / 2)"


class AlbersEqualArea:
    """Ellipsoidal Albers conic projection with northern standard parallels and no false origin."""

    def __init__(
        self,
        semi_major_axis: float,
        inverse_flattening: float,
        parallels: tuple[float, float],
        origin_latitude: float,
        origin_longitude: float,
    ):
        self._axis = semi_major_axis
        self._meridian = origin_longitude
        self._e2 = (2 - 1 / inverse_flattening) / inverse_flattening

        sines = np.sin(np.radians([*parallels, origin_latitude]))
        q1, q2, q0 = self._q(sines)
        m1, m2, _ = (1 - sines**2) / (1 - self._e2 * sines**2)
        self._cone = (m1 - m2) / (q2 - q1)
        self._c = m1 + self._cone * q1
        self._apex = self._axis * np.sqrt(self._c - self._cone * q0) / self._cone

        # To double precision, tan(latitude) / tan(authalic latitude) is a low-degree polynomial in
        # the squared sine of the authalic latitude. Fitting it replaces the usual iteration with a
        # single expression and avoids arcsine, which is slow on the JVM.
        latitudes = np.linspace(0.02, 1.5, 64)
        sin_authalic = self._q(np.sin(latitudes)) / self._q(1.0)
        tan_ratios = np.tan(latitudes) / np.tan(np.arcsin(sin_authalic))
        self._series = np.polynomial.polynomial.polyfit(sin_authalic**2, tan_ratios, 4)

    def _q(self, sine):
        e = np.sqrt(self._e2)
        return (1 - self._e2) * (
            sine / (1 - self._e2 * sine**2) + np.arctanh(e * sine) / e
        )

    def project(self, longitude: str, latitude: str) -> tuple[str, str]:
        sine = f"sin(radians({latitude}))"
        e = _double_literal(np.sqrt(self._e2))
        e2 = _double_literal(self._e2)
        q = f"(1 - {e2}) * ({sine} / (1 - {e2} * pow({sine}, 2)) + atanh({e} * {sine}) / {e})"
        cone = _double_literal(self._cone)
        radius = f"{_double_literal(self._axis / self._cone)} * sqrt({_double_literal(self._c)} - {cone} * {q})"
        angle = f"{cone} * radians({longitude} - {_double_literal(self._meridian)})"
        return (
            f"{radius} * sin({angle})",
            f"{_double_literal(self._apex)} - {radius} * cos({angle})",
        )

    def longitude(self, x: str, y: str) -> str:
        angle = f"degrees(atan2({x}, {_double_literal(self._apex)} - {y}))"
        return f"{_double_literal(self._meridian)} + {angle} * {_double_literal(1 / self._cone)}"

    def auxiliary(self, x: str, y: str) -> str:
        """Return the sine of the authalic latitude, clamped to the nearest pole if out of range."""
        radius_squared = f"(pow({x}, 2) + pow({_double_literal(self._apex)} - {y}, 2))"
        scale = self._cone * self._q(1.0)
        slope = (self._cone / self._axis) ** 2 / scale
        sine = f"{_double_literal(self._c / scale)} - {_double_literal(slope)} * {radius_squared}"
        return f"greatest(-1D, least(1D, {sine}))"

    def latitude(self, auxiliary: str) -> str:
        series = _double_literal(self._series[-1])
        for coefficient in self._series[-2::-1]:
            series = f"({_double_literal(coefficient)} + {auxiliary} * {auxiliary} * {series})"
        return f"degrees(atan2({auxiliary} * {series}, sqrt(1 - {auxiliary} * {auxiliary})))"


# Geographic CRSs, where x and y are already longitude and latitude. Their datums agree to within
# two metres and are treated as equivalent. A missing CRS is also treated as geographic.
GEOGRAPHIC_CRS_CODES = ("EPSG:4326", "EPSG:4269")
EQUAL_AREA_CRS = "EPSG:5070"
PROJECTIONS = {
    EQUAL_AREA_CRS: AlbersEqualArea(
        6378137.0, 298.257222101, (29.5, 45.5), 23.0, -96.0
    ),
    "EPSG:3857": SphericalMercator(6378137.0),
}
