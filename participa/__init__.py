"""participa: research output and gender participation of graduate programs, on Spark.

Subpackages:
    functions  column expressions (normalization, first names, ISSN checks)
    sources    readers of the raw extracts and of a folder of source tables
    operators  cleaning, consolidation, gender estimation, indicators, networks
    plans      named jobs over a source folder and the stored repository
    streaming  continuous ingestion and continuously updated indicators
"""

__version__ = "0.1.0"
