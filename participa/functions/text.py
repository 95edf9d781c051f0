"""Column functions for text: category normalization, given names, ISSNs.

Everything here builds built-in Spark expressions, so it runs inside
whole-stage code generation and never calls back into Python per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space, including no-break and other separator spaces.
WHITESPACE_RUN = r"[\s\p{Z}]+"
EDGE_WHITESPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


@lru_cache(maxsize=1)
def _decomposition_table() -> tuple[str, str]:
    """Precomposed characters of the Basic Multilingual Plane and their base letter.

    Canonical decomposition (NFD) of a precomposed letter is its base letter
    followed by combining marks. Removing the marks afterwards leaves the base,
    so mapping each precomposed letter straight to its base is the same as
    decomposing and then stripping marks. The table is derived from the
    Unicode database of the running Python, not written out by hand.
    """
    source, target = [], []
    for code in range(0x80, 0x10000):
        if 0xD800 <= code <= 0xDFFF:
            continue
        char = chr(code)
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if decomposed != char and len(base) == 1 and base != char:
            source.append(char)
            target.append(base)
    return "".join(source), "".join(target)


def _first_match(text: Column, pattern: str) -> Column:
    """First capture group of `pattern` in `text`, or NULL when it does not match.

    Unlike `nullif(regexp_extract(...), '')` the input appears once in the
    expression tree, so long chains stay small in generated code.
    """
    return F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), F.lit(1))


def normalize_text(col: Column | str) -> Column:
    """Canonical form of a category or name.

    Accents removed (composed or decomposed), upper case, every run of white
    space made one space, trimmed; an empty result becomes NULL. The function
    is idempotent, so normalized columns can be normalized again safely.
    """
    col = F.col(col) if isinstance(col, str) else col
    source, target = _decomposition_table()
    stripped = F.regexp_replace(F.translate(col, source, target), r"\p{M}", "")
    spaced = F.regexp_replace(F.upper(stripped), WHITESPACE_RUN, " ")
    return _first_match(spaced, r"(?s)^ ?([^ ](?:.*[^ ])?) ?$")


def normalize_value(value: str | None) -> str | None:
    """The same normalization as `normalize_text`, for a Python string such as a parameter."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    stripped = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
    return " ".join(stripped.upper().split()) or None


def strip_edges(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, keep the rest."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, EDGE_WHITESPACE, "")


def first_name(col: Column | str) -> Column:
    """First given name of an author name, or NULL.

    Works on the normalized name. For `SURNAME, Given` the part after the last
    comma is the given part (the possessive `*+` never backs off to an
    earlier comma). The first name is the leading run of letters A-Z when it
    has at least two letters, so initials such as `J. Silva` give NULL.
    """
    return _first_match(normalize_text(col), r"^(?:[^,]*,)*+ ?([A-Z]{2,})")


def person_key(person_id: Column | str, author_name: Column | str) -> Column:
    """Identity of an author: the person id in decimal, else `N:` and the normalized name."""
    person_id = F.col(person_id) if isinstance(person_id, str) else person_id
    return F.coalesce(person_id.cast("string"), F.concat(F.lit("N:"), normalize_text(author_name)))


def issn_digits(col: Column | str) -> Column:
    """ISSN trimmed, upper-cased and without hyphens."""
    col = F.col(col) if isinstance(col, str) else col
    return F.replace(F.upper(strip_edges(col)), F.lit("-"), F.lit(""))


def issn_canonical(col: Column | str) -> Column:
    """`NNNN-NNNC` when seven digits and a digit or X remain after cleaning, else NULL."""
    digits = issn_digits(col)
    return F.when(
        digits.rlike(r"^[0-9]{7}[0-9X]$"),
        F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 4)),
    )


def issn_check_char(canonical: Column | str) -> Column:
    """Expected check character of a canonical ISSN.

    Weights 8 down to 2 on the seven digits; r = (11 - sum mod 11) mod 11,
    written X when it is 10.
    """
    canonical = F.col(canonical) if isinstance(canonical, str) else canonical
    digits = F.replace(canonical, F.lit("-"), F.lit(""))
    total = sum(F.substring(digits, i + 1, 1).cast("int") * (8 - i) for i in range(7))
    remainder = (F.lit(11) - total % 11) % 11
    return F.when(remainder == 10, F.lit("X")).otherwise(remainder.cast("string"))
