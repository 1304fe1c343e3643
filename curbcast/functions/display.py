"""String formatting for reports and UI selectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def format_fixed_decimals(number: str, decimals: int) -> Column:
    """Format a double to fixed precision as Python does, rounding its exact value half to even.

    ``format_number`` matches Python except at half a unit in the last decimal place, which is special-cased.
    Digits beyond a double's 17 significant digits are printed as zeros.
    """
    half_unit = float(f"5e-{decimals + 1}")
    return expr(f"""CASE
            WHEN isnan({number}) THEN 'nan'
            WHEN abs({number}) = double('Infinity') THEN if({number} < 0, '-inf', 'inf')
            WHEN abs({number}) = {half_unit}D THEN if({number} < 0, '-', '') || '{half_unit:.{decimals}f}'
            ELSE format_number(double({number}), '{0:.{decimals}f}')
        END""")


def zone_label(
    zone_id: str = "zone_id", borough: str = "borough", zone_name: str = "zone_name"
) -> Column:
    """Build the zone selector label: id, borough and name separated by spaced em dashes, with 'nan' for nulls."""
    parts = ", ".join(
        f"coalesce(string({part}), 'nan')" for part in (zone_id, borough, zone_name)
    )
    return expr(f"concat_ws(' — ', {parts})")
