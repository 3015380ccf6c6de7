"""Column expressions shared by the reports (all JVM-side, no Python UDFs)."""

from contrail.functions.columns import (
    country_code,
    is_home,
    month_of,
    strictly_between,
)

__all__ = ["country_code", "is_home", "month_of", "strictly_between"]
