"""Business rules of the cleaning and loading stages, gathered in one place."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    """Constants the cleaning and loading stages apply.

    The defaults are the rules of the supply-chain model: service levels of
    7 days for North America and 12 for APAC, a ship date imputed 2 days after
    the order, a delivery imputed 5 days after shipping, an inverted delivery
    repaired to 3 days after shipping, and a calendar from 2019 to 2025.
    """

    # Service level, in days from shipping to delivery, per customer region.
    sla_days: tuple[tuple[str, int], ...] = (("North America", 7), ("APAC", 12))
    # Countries whose customers belong to North America; every other country,
    # including a missing one, is APAC.
    north_america_countries: tuple[str, ...] = ("Canada", "USA")
    north_america: str = "North America"
    default_region: str = "APAC"
    # Spellings of region labels (after trimming and lower-casing) and the
    # standard label each one maps to.
    region_aliases: tuple[tuple[str, str], ...] = (
        ("na", "North America"),
        ("north america", "North America"),
        ("apac", "APAC"),
        ("asia pacific", "APAC"),
    )
    ship_fill_days: int = 2
    delivery_fill_days: int = 5
    delivery_repair_days: int = 3
    calendar_start: dt.date = dt.date(2019, 1, 1)
    calendar_end: dt.date = dt.date(2025, 12, 31)
    # Default text length limit of the warehouse schema, and the exceptions.
    text_limit: int = 50
    text_limits: tuple[tuple[str, int], ...] = field(default=(("WarehouseName", 100),))

    def limit_for(self, column: str) -> int:
        return dict(self.text_limits).get(column, self.text_limit)


DEFAULT_RULES = Rules()
