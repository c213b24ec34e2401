"""Column expressions derived from a single payment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    concat,
    cos,
    radians,
    sin,
    sqrt,
    substring,
    try_divide,
    when,
)

from swipewatch.functions.arithmetic import column

MISSING_ZIP = "missing_zip"
EARTH_RADIUS_KM = 6371.0

# Point-of-sale entry mode codes and their descriptions.
ENTRY_MODES = {
    0: "Entry Mode Unknown",
    1: "POS Entry Mode Manual",
    2: "POS Entry Model Partial MSG Stripe",
    5: "POS Entry Circuit Card",
    7: "RFID Chip (Chip card processed using chip)",
    79: "POS Entry Mode Unknown",
    80: "Chip Fallback to Magnetic Stripe",
    81: "POS Entry E-Commerce",
    90: "POS Entry Full Magnetic Stripe Read",
    91: "POS Entry Circuit Card Partial",
}

# Amount bands and their inclusive upper bounds, in ascending order.
AMOUNT_BANDS = {
    "low": 0,
    "medium": 25,
    "high": 75,
    "very_high": 150,
    "extreme": 999999999,
}


def entry_mode_description(code: Column | str = "pos_entry_mode") -> Column:
    """Map a POS entry mode code to its description; null for an unknown code."""
    return coalesce(
        *(
            when(column(code) == mode, description)
            for mode, description in ENTRY_MODES.items()
        )
    )


def amount_band(
    amount: Column | str = "transaction_amount",
    bands: Mapping[str, float] = AMOUNT_BANDS,
) -> Column:
    """Return the first band whose upper bound is at least ``amount``; null above the last bound."""
    return coalesce(
        *(
            when(column(amount) <= upper_bound, band)
            for band, upper_bound in bands.items()
        )
    )


def cash_ratio() -> Column:
    """Return the ratio of transaction amount to available cash; null if available cash is zero or null."""
    return try_divide("transaction_amount", "available_cash")


def zip_area() -> Column:
    """Build a coarse location key: the first three characters of the imputed ZIP code, followed by the country."""
    return concat(substring("merchant_zip_imputed", 1, 3), "merchant_country")


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs of ``latitude`` and ``longitude`` in degrees."""
    sin_half_dlat = sin(radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = sin(radians(end.longitude - start.longitude) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(start.latitude)) * cos(radians(end.latitude)) * sin_half_dlon**2
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
