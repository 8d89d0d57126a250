"""Column expressions for order cleaning, built only from Spark built-ins."""

from ordersmith.functions.dates import date_shape, iso_date, parse_first_date, parsed_shape, ymd_text
from ordersmith.functions.money import (
    amount_text,
    exceeds,
    parse_amount,
    parse_float,
    round_float,
    round_money,
)
from ordersmith.functions.predicates import has_text, has_value, is_allowed
from ordersmith.functions.text import alias_key, map_aliases, normalize_code, strip_text

__all__ = [
    "alias_key", "amount_text", "date_shape", "ymd_text", "exceeds", "has_text", "has_value",
    "is_allowed", "iso_date", "map_aliases", "normalize_code", "parse_amount", "parse_first_date",
    "parse_float", "parsed_shape", "round_float", "round_money", "strip_text",
]
