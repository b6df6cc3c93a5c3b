"""Column expressions shared by the operators."""

from vitrine.functions.expressions import (
    clamp,
    contains_ci,
    display_amount,
    display_date,
    elapsed_days,
    flag_list,
    local_instant,
    ntz_literal,
    number_or_zero,
    parse_decimal_text,
    parse_wallclock,
    safe_div,
    shifted_date,
    unusable_decimal_text,
    utc_literal,
)

__all__ = [
    "clamp", "contains_ci", "display_amount", "display_date", "elapsed_days", "flag_list",
    "local_instant", "ntz_literal", "number_or_zero", "parse_decimal_text", "parse_wallclock",
    "safe_div", "shifted_date", "unusable_decimal_text", "utc_literal",
]
