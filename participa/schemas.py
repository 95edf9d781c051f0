"""Fixed schemas of the raw extracts.

Readers bind columns by name and cast to these types, so a reordered or
partial extract can never shift values into the wrong column.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROGRAMS = T.StructType(
    [
        T.StructField("program_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("program_name", T.StringType()),
        T.StructField("institution", T.StringType()),
        T.StructField("broad_area", T.StringType()),
        T.StructField("knowledge_area", T.StringType()),
        T.StructField("subarea", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("capes_grade", T.StringType()),
        T.StructField("modality", T.StringType()),
    ]
)

PRODUCTIONS = T.StructType(
    [
        T.StructField("production_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("program_id", T.StringType()),
        T.StructField("institution", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("production_type", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("concentration_area", T.StringType()),
        T.StructField("research_line", T.StringType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("issn", T.StringType()),
        T.StructField("thesis_linked", T.BooleanType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

AUTHORS = T.StructType(
    [
        T.StructField("production_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("program_id", T.StringType()),
        T.StructField("author_order", T.IntegerType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("link_type", T.StringType()),
        T.StructField("degree_level", T.StringType()),
        T.StructField("author_area", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

FUNDERS = T.StructType(
    [
        T.StructField("project_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("program_id", T.StringType()),
        T.StructField("institution", T.StringType()),
        T.StructField("funder_name", T.StringType()),
        T.StructField("funding_nature", T.StringType()),
        T.StructField("funding_program", T.StringType()),
    ]
)

NAME_LABELS = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

TABLES = {
    "programs": PROGRAMS,
    "productions": PRODUCTIONS,
    "authors": AUTHORS,
    "funders": FUNDERS,
    "name_labels": NAME_LABELS,
}


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
