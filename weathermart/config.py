"""Business rules for filtering stations and labelling weather."""

import json
from dataclasses import dataclass
from typing import Self


@dataclass(frozen=True)
class BoundingBox:
    """An inclusive latitude and longitude range, in degrees."""

    south: float
    north: float
    west: float
    east: float


@dataclass(frozen=True)
class Rules:
    """Configuration for one market. The defaults are for the United Kingdom.

    Attributes:
        station_box: bounding box that a station must be within to be matched to a city.
        station_prefix: country code that a station id must start with to be matched to a city.
        hot_from: minimum mean temperature, in degrees Celsius, of a ``Hot`` day.
        cold_up_to: maximum mean temperature of a ``Cold`` day.
        unknown_temp_label: label for days with no mean temperature.
        missing_precipitation: fill value, in mm, for missing precipitation; ``None`` keeps null.
    """

    station_box: BoundingBox = BoundingBox(south=49.8, north=61.1, west=-8.7, east=2.0)
    station_prefix: str = "UK"
    hot_from: float = 20.0
    cold_up_to: float = 10.0
    unknown_temp_label: str | None = "Mild"
    missing_precipitation: float | None = 0.0

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse a JSON object of overrides to the defaults. Unknown fields raise an error."""
        overrides = json.loads(text)
        if "station_box" in overrides:
            overrides["station_box"] = BoundingBox(**overrides["station_box"])
        return cls(**overrides)


UK_RULES = Rules()
