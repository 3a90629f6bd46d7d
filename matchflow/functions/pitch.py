"""Pitch coordinates and zones. The team performing the event always attacks towards ``x = PITCH_LENGTH``."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hypot,
    least,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from matchflow.functions.json_text import JSON_NUMBER, JSON_WHITESPACE

PITCH_LENGTH = 120
PITCH_WIDTH = 80
ZONE_SIZE = 10
ZONES_X = PITCH_LENGTH // ZONE_SIZE
ZONES_Y = PITCH_WIDTH // ZONE_SIZE
ZONE_COUNT = ZONES_X * ZONES_Y

_COORDINATE_PATTERN = f"{JSON_WHITESPACE}{JSON_NUMBER}{JSON_WHITESPACE}"
_POINT_PATTERN = rf"\A{JSON_WHITESPACE}\[({_COORDINATE_PATTERN},{_COORDINATE_PATTERN})(?:,{_COORDINATE_PATTERN})*+\]{JSON_WHITESPACE}\z"


class Point(NamedTuple):
    x: Column
    y: Column

    @classmethod
    def parse(cls, location: Column | str) -> "Point":
        """Parse x and y from the first two elements of a numeric JSON array. Both are null for any other input."""
        xy_text = regexp_extract(location, _POINT_PATTERN, 1)
        return cls(
            *(
                substring_index(xy_text, ",", count).try_cast("double")
                for count in (1, -1)
            )
        )

    def on_pitch(self) -> Column:
        """Check whether the point is within the pitch bounds (inclusive). Return null for a null point."""
        return self.x.between(0, PITCH_LENGTH) & self.y.between(0, PITCH_WIDTH)

    def zone(self) -> Column:
        """Return the point's grid zone index, or null if it is out of bounds. See :func:`zone_coordinates`."""
        zone_x = least(floor(self.x / ZONE_SIZE), lit(ZONES_X - 1))
        zone_y = least(floor(self.y / ZONE_SIZE), lit(ZONES_Y - 1))
        return when(self.on_pitch(), (zone_x * ZONES_Y + zone_y).cast("int"))

    def distance_to(self, other: "Point") -> Column:
        return hypot(other.x - self.x, other.y - self.y)


def zone_coordinates(zone_col: str) -> list[Column]:
    """Convert a zone index to zero-based ``zone_x`` and ``zone_y`` columns."""
    return [
        expr(f"int({zone_col} div {ZONES_Y}) AS zone_x"),
        expr(f"pmod({zone_col}, {ZONES_Y}) AS zone_y"),
    ]
