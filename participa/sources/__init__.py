"""Readers for the raw extracts and the folder of source tables."""

from participa.sources.extracts import (
    MissingColumnError,
    bind_to_schema,
    read_authors,
    read_extracts,
    read_funders,
    read_name_labels,
    read_productions,
    read_programs,
    union_extracts,
)
from participa.sources.tables import SourceTables

__all__ = [
    "MissingColumnError",
    "SourceTables",
    "bind_to_schema",
    "read_authors",
    "read_extracts",
    "read_funders",
    "read_name_labels",
    "read_productions",
    "read_programs",
    "union_extracts",
]
