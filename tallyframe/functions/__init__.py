"""Column-expression building blocks shared by the operators."""

from tallyframe.functions.numbers import decimal_number, round_half_up, whole_number
from tallyframe.functions.text import (
    drop_trailing_cr,
    letters_words,
    message_words,
    no_punct_words,
    numeronym,
    strip_control,
    title_words,
    words,
)

__all__ = [
    "decimal_number",
    "drop_trailing_cr",
    "letters_words",
    "message_words",
    "no_punct_words",
    "numeronym",
    "round_half_up",
    "strip_control",
    "title_words",
    "whole_number",
    "words",
]
