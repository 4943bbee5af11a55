"""Country to world-region mapping.

Countries are matched as stored, exactly: a null country, a variant spelling ('usa', 'USA ')
or any country not listed falls into ``UNMAPPED``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNMAPPED = "Unmapped"

# The fixed region of each mapped country, as exact strings.
REGION_COUNTRIES: dict[str, tuple[str, ...]] = {
    "North America": ("USA", "Canada"),
    "South America": ("Brazil", "Argentina", "Chile"),
    "Asia-Pacific": ("Australia", "India"),
    "Europe": (
        "Austria", "Belgium", "Czech Republic", "Denmark", "Finland", "France", "Germany",
        "Hungary", "Ireland", "Italy", "Netherlands", "Norway", "Poland", "Portugal", "Spain",
        "Sweden", "United Kingdom",
    ),
}


def region_of(country: Column | str = "country", mapping: dict[str, tuple[str, ...]] | None = None) -> Column:
    """The region of ``country`` under ``mapping`` (default ``REGION_COUNTRIES``), else Unmapped.

    The mapping is a fixed literal, so this is a constant-size CASE expression that stays inside
    whole-stage code generation; no lookup table is joined or broadcast.
    """
    mapping = REGION_COUNTRIES if mapping is None else mapping
    col = F.col(country) if isinstance(country, str) else country
    expr = None
    for region, countries in mapping.items():
        cond = col.isin(*countries)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return F.lit(UNMAPPED) if expr is None else expr.otherwise(F.lit(UNMAPPED))
