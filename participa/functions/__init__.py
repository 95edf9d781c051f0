"""Column-level functions shared by the operators."""

from participa.functions.text import (
    first_name,
    issn_canonical,
    issn_check_char,
    issn_digits,
    normalize_text,
    person_key,
    strip_edges,
)

__all__ = [
    "first_name",
    "issn_canonical",
    "issn_check_char",
    "issn_digits",
    "normalize_text",
    "person_key",
    "strip_edges",
]
