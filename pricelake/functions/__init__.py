"""Column expressions shared by the operators: text parsing and stable keys."""

from pricelake.functions.keys import key_text, surrogate_id
from pricelake.functions.parsing import (
    DATE_PREFIX_PATTERN,
    NUMBER_PATTERN,
    is_number,
    parse_date,
    parse_decimal,
    parse_integer_part,
)

__all__ = [
    "DATE_PREFIX_PATTERN",
    "NUMBER_PATTERN",
    "is_number",
    "key_text",
    "parse_date",
    "parse_decimal",
    "parse_integer_part",
    "surrogate_id",
]
