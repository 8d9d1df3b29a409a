"""Column expressions shared by the operators."""

from retentio.functions.text import code, norm, norm_in, upper_code
from retentio.functions.terms import (
    aid_year, next_main_term_order, season_of_code, term_order_of_code, term_slot,
)

__all__ = [
    "code", "norm", "norm_in", "upper_code", "aid_year", "next_main_term_order",
    "season_of_code", "term_order_of_code", "term_slot",
]
