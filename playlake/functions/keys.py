"""Deterministic surrogate keys, derived only from row values so they are stable across runs and clusters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for null key parts. Matches dbt's, so that keys are compatible with marts built by dbt.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """Return the MD5 hex digest of the parts, cast to strings and joined with '-'."""
    columns = [F.col(part) if isinstance(part, str) else part for part in parts]
    return F.md5(
        F.concat_ws(
            "-",
            *[F.coalesce(part.cast("string"), F.lit(NULL_MARKER)) for part in columns],
        )
    )


def format_double(number: Column) -> Column:
    """Format a double as SQL databases do: '40' for 40.0, and '0' for both 0.0 and -0.0."""
    return F.regexp_replace((number + 0.0).cast("string"), r"\.0$", "")


def pack_key_sql(key: str) -> str:
    """Return SQL that packs a 32-digit hex surrogate key into 16 bytes, halving its shuffle size.

    The result is cast to string because the planner estimates binary values at 100 bytes and would broadcast less often.
    """
    return f"CAST(unhex({key}) AS STRING)"


def unpack_key_sql(key: str) -> str:
    """Return SQL that restores a surrogate key packed by `pack_key_sql`."""
    return f"lower(hex({key}))"
