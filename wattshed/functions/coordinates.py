"""Coordinate systems, carried in the metadata of the columns that hold coordinates.

Nothing is ever reprojected. Systems with the same axes, such as WGS 84 and GDA2020, are joined as they are,
although their datums may lie a little apart. A join across different axes would silently match nothing, or
the wrong regions, and is refused. A column without a tag is taken to be in degrees from Greenwich.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METADATA_KEY = "crs"
CRS_SCHEMA = "struct<name:string,epsg:int,is_projected:boolean,unit:string,unit_size:double,meridian:double>"


class CoordinateMismatchError(ValueError):
    """Two sides of a spatial join do not measure their coordinates alike."""


@dataclass(frozen=True)
class CoordinateSystem:
    """``unit_size`` is in radians, or in metres if the system is projected. ``meridian`` is where x is 0."""

    name: str
    epsg: int | None = None
    is_projected: bool = False
    unit: str = "degree"
    unit_size: float = math.radians(1)
    meridian: float = 0.0

    def __str__(self) -> str:
        origin = f" from the meridian at {self.meridian:g}" if self.meridian else ""
        return f"{self.name}{f' (EPSG:{self.epsg})' if self.epsg else ''}, by the {self.unit.lower()}{origin}"

    @property
    def metadata(self) -> dict[str, dict[str, object]]:
        """The column metadata that names this system."""
        return {
            METADATA_KEY: {
                key: value for key, value in asdict(self).items() if value is not None
            }
        }

    def has_axes_of(self, other: CoordinateSystem) -> bool:
        """Whether coordinates can be compared unchanged. Projections must be the very same, by code or else by name."""
        if self.is_projected != other.is_projected or self.meridian != other.meridian:
            return False
        is_same = (
            self.epsg == other.epsg
            if self.epsg and other.epsg
            else self.name == other.name
        )
        # Files round the size of a degree to as few as six digits.
        return math.isclose(self.unit_size, other.unit_size, rel_tol=1e-4) and (
            is_same or not self.is_projected
        )


WGS84 = CoordinateSystem("WGS 84", 4326)
GDA2020 = CoordinateSystem("GDA2020", 7844)


def with_crs(rows: DataFrame, system: CoordinateSystem, *columns: str) -> DataFrame:
    """The rows with some columns declared to be in a system. The values stay as they are."""
    for column in columns:
        rows = rows.withMetadata(column, system.metadata)
    return rows


def get_crs(rows: DataFrame, column: str) -> CoordinateSystem:
    """The system that a column is tagged with."""
    tag = rows.schema[column].metadata.get(METADATA_KEY)
    return CoordinateSystem(**tag) if tag else WGS84


def require_compatible_crs(first: CoordinateSystem, *others: CoordinateSystem) -> None:
    """Raise :class:`CoordinateMismatch` unless all systems can be joined unchanged."""
    for other in others:
        if not first.has_axes_of(other):
            raise CoordinateMismatchError(
                f"coordinates in {first}, cannot be joined to coordinates in {other}"
            )


def require_points_in_crs(system: CoordinateSystem, points: DataFrame) -> None:
    """:func:`require_same_axes` for rows with a ``lon`` and a ``lat``."""
    require_compatible_crs(system, get_crs(points, "lon"), get_crs(points, "lat"))


def parse_crs_wkt(text: Column) -> Column:
    """The fields of a :class:`CoordinateSystem`, as ``CRS_SCHEMA``, from the well-known text of a .prj file.

    The text nests. A system's own name comes first, and its own unit and code come after those of its parts.
    """

    def found(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, f"(?is){pattern}", 1), F.lit(""))

    def number_of(keyword: str, default: float) -> Column:
        return F.coalesce(
            found(rf'^.*\b{keyword}\s*\["[^"]*"\s*,([^,\]]*)').try_cast("double"),
            F.lit(default),
        )

    return F.struct(
        F.coalesce(found(r'"([^"]*)"'), F.lit("an unnamed system")).alias("name"),
        found(r'AUTHORITY\s*\["EPSG"\s*,\s*"?(\d+)"?\s*\]\s*\]\s*$')
        .try_cast("int")
        .alias("epsg"),
        found(r"^\W*(PROJCS)").isNotNull().alias("is_projected"),
        F.coalesce(found(r'^.*\bUNIT\s*\["([^"]*)"'), F.lit(WGS84.unit)).alias("unit"),
        number_of("UNIT", WGS84.unit_size).alias("unit_size"),
        number_of("PRIMEM", WGS84.meridian).alias("meridian"),
    )
