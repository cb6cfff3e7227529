"""Business rules that differ between the two mart variants."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from starmart.plans.calendar import DEFAULT_SPAN, CalendarSpan

# Display name for each territory country code.
COUNTRIES = {
    "US": "United States",
    "CA": "Canada",
    "FR": "France",
    "DE": "Germany",
    "AU": "Australia",
    "GB": "Great Britain",
}


@dataclass(frozen=True)
class Variant:
    """A set of business rules for the mart. Derive your own from `MAIN` with `dataclasses.replace`.

    Attributes:
        span: the calendar's date range; orders outside it are excluded from the facts.
        discount_sign: whether a line's discount is subtracted from or added to its subtotal.
        line_total_as_money: whether billed totals are rounded to four decimal places.
        skip_null_name_parts: whether null parts are skipped when building a customer's full name.
        countries: the country name for each territory country code.
        other_country: the default name for unmapped codes.
        stages_channel: whether the channel dimension is materialized rather than derived on read.
        has_summary: whether the order-grain fact is published.
    """

    span: CalendarSpan
    discount_sign: Literal["-", "+"]
    line_total_as_money: bool
    skip_null_name_parts: bool
    countries: Mapping[str, str]
    other_country: str | None
    stages_channel: bool
    has_summary: bool


MAIN = Variant(
    span=DEFAULT_SPAN,
    discount_sign="-",
    line_total_as_money=False,
    skip_null_name_parts=False,
    countries=COUNTRIES,
    other_country="Error",
    stages_channel=True,
    has_summary=True,
)

# The added discount and the misspelled GB label are intentional: downstream consumers expect them.
ALT = Variant(
    span=CalendarSpan(years=4),
    discount_sign="+",
    line_total_as_money=True,
    skip_null_name_parts=True,
    countries={**COUNTRIES, "GB": "United Kindom"},
    other_country=None,
    stages_channel=False,
    has_summary=False,
)
