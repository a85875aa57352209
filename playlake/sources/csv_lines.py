"""Strict parser for CSV files without multiline fields.

Spark's CSV reader silently repairs malformed quoting and parses 'nan' or '1d' as numbers. Neither is acceptable
in a lookup table, so lines are split with a regex that matches only well-formed fields: comma-delimited and
optionally double-quoted, with embedded quotes escaped by doubling. Backslash is not an escape character.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StructType

from playlake.functions.planning import evaluate_once
from playlake.operators.ordered import with_running_aggregates

BAD_HEADER = "bad_header"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIELD_AFTER_COMMA = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as one row per line.

    `line_no` sorts by file path, then by position in the file. It is a struct because assigning
    consecutive numbers would require another pass over the files.
    """
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
    )
    return spark.read.text(path).select(
        position.alias("line_no"), F.col("value").alias("line_text")
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines into typed columns by position, with the rejection reason for malformed lines in `fault`.

    Empty lines and headers are skipped. Empty fields and invalid or out-of-range numbers become null
    without causing the line to be rejected.
    """
    text = _line_without_bom()
    fields = F.col("_fields")
    is_header = F.substring_index(text, ",", 1).isin(
        schema.names[0], f'"{schema.names[0]}"'
    )
    values = [
        _typed(F.get(fields, i), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    return (
        lines.filter((text != "") & ~is_header)
        .withColumn("_fields", evaluate_once(_split_fields(text)))
        .select(
            "line_no",
            "line_text",
            _rejection_reason(fields, F.lit(len(schema))).alias("fault"),
            *values,
        )
    )


def parse_by_header(
    lines: DataFrame,
    schema: StructType,
    column_aliases: dict[str, str],
    header_optional: bool = False,
) -> DataFrame:
    """Parse like `parse_lines`, but map each column to its first name match in the nearest preceding header.

    A header is a well-formed line with the schema's first column name in any field; `header_line_no` identifies it.
    A line is rejected as 'bad_header' if its header lacks a column, or if it has no header and `header_optional` is
    False. For lines from `read_lines`, a header applies only within its own file.
    """
    text = _line_without_bom()
    first_column = schema.names[0]

    def parse_header(fields: Column) -> Column:
        names = F.transform(fields, _unquote)
        alias_map = F.create_map(
            *[F.lit(name) for pair in column_aliases.items() for name in reversed(pair)]
        )
        canonical_names = F.transform(
            names, lambda name: F.coalesce(alias_map[name], name)
        )
        indices = F.transform(
            F.lit(schema.names),
            lambda name: F.array_position(canonical_names, name).cast("int") - 1,
        )
        is_header = F.array_contains(names, first_column) & (
            F.array_join(fields, ",") == text
        )
        return F.when(
            is_header,
            F.struct("line_no", F.size(fields).alias("width"), indices.alias("places")),
        )

    # Only the few lines that contain the first column's name are split twice.
    header = F.when(
        text.contains(first_column),
        F.transform(F.array(_split_fields(text)), parse_header)[0],
    )
    from_files = isinstance(lines.schema["line_no"].dataType, StructType)
    file, bucket = (
        ("line_no.file_path", "line_no.file_block_start")
        if from_files
        else ("''", "line_no >> 16")
    )
    non_empty = lines.filter(text != "").withColumns(
        {"_file": F.expr(file), "_own": header}
    )
    with_headers = with_running_aggregates(
        non_empty,
        ["_file"],
        ["line_no"],
        F.expr(bucket),
        maxima={"_header": F.col("_own")},
    )

    width, indices, fields = (
        F.col("_header.width"),
        F.col("_header.places"),
        F.col("_fields"),
    )
    if header_optional:
        width, indices = F.coalesce(width, F.lit(len(schema))), F.coalesce(
            indices, F.lit(list(range(len(schema))))
        )
    reject_reason = F.when(
        F.array_min(indices) >= 0, _rejection_reason(fields, width)
    ).otherwise(BAD_HEADER)
    values = [
        _typed(F.get(fields, indices[i]), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    return (
        with_headers.filter(F.isnull("_own"))
        .withColumn("_fields", evaluate_once(_split_fields(text)))
        .select(
            "line_no",
            "line_text",
            F.col("_header.line_no").alias("header_line_no"),
            reject_reason.alias("fault"),
            *values,
        )
    )


def _line_without_bom() -> Column:
    raw = F.col("line_text")
    return F.when(raw.startswith(_BYTE_ORDER_MARK), F.substr(raw, F.lit(2))).otherwise(
        raw
    )


def _split_fields(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_AFTER_COMMA))


def _rejection_reason(fields: Column, width: Column) -> Column:
    return F.when(F.array_join(fields, ",") != _line_without_bom(), "bad_quote").when(
        F.size(fields) != width, "field_count"
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _typed(field: Column, data_type: DataType) -> Column:
    text = _unquote(field)
    if isinstance(data_type, IntegerType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        number = text.try_cast(data_type)
        return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)
    return F.when(text != "", text)
