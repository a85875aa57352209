"""Expressions for cleaning, validating and parsing text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Maximum length of a text column in the relational staging tables.
MAX_TEXT_LENGTH = 255


def clean_artist_name(name: Column | str) -> Column:
    """Undo the escaping that players add: remove double quotes, then pairs of backslashes."""
    return F.replace(F.replace(name, F.lit('"')), F.lit("\\\\"))


def normalize_text(text: Column | str) -> Column:
    """Normalize text for matching: apply Unicode NFC, lowercase it and trim surrounding spaces.

    Spark has no built-in Unicode normalization, so this uses an Arrow-optimized Python UDF. Apply it to distinct
    names rather than to every event.
    """

    @F.udf("string", useArrow=True)
    def normalize(value: str | None) -> str | None:
        return (
            None
            if value is None
            else unicodedata.normalize("NFC", value).lower().strip(" ")
        )

    return normalize(text)


def has_long_text(schema: StructType, max_length: int = MAX_TEXT_LENGTH) -> Column:
    """Check whether any string column exceeds `max_length` code points. Never returns null."""
    lengths = [
        F.length(field.name)
        for field in schema
        if isinstance(field.dataType, StringType)
    ]
    return F.greatest(F.lit(0), *lengths) > max_length


def platform(user_agent: Column | str) -> Column:
    """Extract the device platform: the letters right after the first opening parenthesis, or 'unknown' if none."""
    platform_name = F.regexp_extract(user_agent, r"\(([A-Za-z]*)", 1)
    return F.when(platform_name != "", platform_name).otherwise("unknown")
