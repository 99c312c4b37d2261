"""Patterns for numbers written as text.

Readers check the shape of a whole line with one anchored pattern built from these fields and only
then cast the fields (``try_cast`` gives null on overflow), so malformed input is set aside instead
of failing the job under ANSI mode, and no per-field pattern runs on every value.
"""

from __future__ import annotations

# Decimal integer with an optional sign, optionally padded with blanks (space or tab).
INTEGER_FIELD = r"[ \t]*[+-]?[0-9]+[ \t]*"
# Decimal number with an optional fraction and exponent, optionally padded with blanks.
DECIMAL_FIELD = r"[ \t]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*"


def first_then_decimals(n_decimals: int, sep: str = ",") -> str:
    """Pattern of a whole line: any first field, then exactly ``n_decimals`` decimal fields. One
    match per line checks every field at once. The repetition gives nothing back once matched, so
    lines with thousands of fields don't exhaust the stack."""
    return f"^[^{sep}]*(?:{sep}{DECIMAL_FIELD}){{{n_decimals}}}+$"
