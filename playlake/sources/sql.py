"""DuckDB SQL for decoding payloads and parsing CSV lines, used as building blocks by the other `sql` modules."""

from pyspark.sql.types import StructField, StructType

from playlake.schemas import (
    EVENT_SCHEMAS,
    LISTENS,
    MESSAGE_TABLES,
    PAGE_VIEWS,
    SONG_SCHEMA,
    STATE_SCHEMA,
    TOPICS,
)
from playlake.sources.payloads import get_json_field_names


def objects_sql(topic: str) -> str:
    """Build a query for a topic's messages, adding `doc`: the payload if it is a JSON object, otherwise null."""
    return f"""
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM {MESSAGE_TABLES[topic]}
    """


def json_field_sql(name: str, type_name: str) -> str:
    """Build an expression that extracts field `name` from `doc` as the given Spark SQL type, or null if invalid."""
    text = f"(doc ->> '$.{name}')"
    json_type = f"json_type(doc, '$.{name}')"
    bigint = f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) END"
    number = f"TRY_CAST({text} AS DOUBLE)"
    return {
        "string": text,
        "bigint": bigint,
        "int": f"TRY_CAST({bigint} AS INTEGER)",
        "double": f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite({number}) THEN {number} END",
        "boolean": f"CASE WHEN {json_type} = 'BOOLEAN' THEN {text} = 'true' END",
        "timestamp": f"epoch_ms(CASE WHEN {bigint} BETWEEN -62135596800000 AND 253402300799999 THEN {bigint} END)",
    }[type_name]


def decoded_sql(topic: str) -> str:
    """Build a query that decodes a topic's messages, prepending the partition, offset and broker timestamp."""

    def column_sql(field: StructField) -> str:
        exprs = [
            json_field_sql(name, field.dataType.simpleString())
            for name in get_json_field_names(topic, field.name)
        ]
        return f"coalesce({', '.join(exprs)}) AS {field.name}"

    columns = ", ".join(map(column_sql, EVENT_SCHEMAS[topic]))
    return f"SELECT partition_no, offset_no, broker_ts::TIMESTAMP AS broker_ts, {columns} FROM ({objects_sql(topic)})"


def lake_rows_sql(topic: str) -> str:
    """Build a query that decodes a topic's messages into the lake schema."""
    return f"""
    SELECT * EXCLUDE (partition_no, offset_no, broker_ts),
           year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour
    FROM ({decoded_sql(topic)})
    """


def csv_fields_sql(table: str) -> str:
    """Build a query for the `line_no` and `fields` of non-empty CSV lines; `fields` is null on malformed quoting."""
    field_pattern = '("(?:[^"]|"")*"|[^,"]*)'
    return f"""
    SELECT line_no, CASE WHEN regexp_full_match(line, '{field_pattern}(,{field_pattern})*') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line, ',{field_pattern}', 1)
    ] END AS fields
    FROM (SELECT line_no, regexp_replace(line_text, '^' || chr(65279), '') AS line FROM {table})
    WHERE line <> ''
    """


def csv_value_sql(text: str, field: StructField) -> str:
    """Build an expression that casts CSV text to the field's type, aliased to the field's name."""
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    number = f"TRY_CAST({text} AS DOUBLE)"
    value = {
        "string": f"nullif({text}, '')",
        "int": rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN TRY_CAST({text} AS INTEGER) END",
        "double": f"CASE WHEN regexp_full_match({text}, '{decimal_pattern}') AND isfinite({number}) THEN {number} END",
    }[field.dataType.simpleString()]
    return f"{value} AS {field.name}"


def csv_rows_sql(table: str, schema: StructType) -> str:
    """Build a query that parses well-formed CSV data lines into typed rows with their `line_no`."""
    return f"""
    SELECT line_no, {", ".join(csv_value_sql(f"fields[{index}]", field) for index, field in enumerate(schema, 1))}
    FROM ({csv_fields_sql(table)})
    WHERE len(fields) = {len(schema)} AND fields[1] <> '{schema.names[0]}'
    """


def clean_name_sql(column: str) -> str:
    """Build an expression that strips double quotes and backslash pairs from an artist name."""
    return rf"""replace(replace({column}, '"', ''), '\\', '')"""


def for_each_topic_sql(template: str) -> str:
    """Substitute `{topic}` and `{decoded}` in the template for each topic and combine the queries with UNION ALL."""
    statements = [
        template.replace("{topic}", topic).replace(
            "{decoded}", f"({decoded_sql(topic)})"
        )
        for topic in TOPICS
    ]
    return " UNION ALL ".join(f"({statement})" for statement in statements)


DECODED_LISTENS_SQL = decoded_sql(LISTENS)
DECODED_PAGE_VIEWS_SQL = decoded_sql(PAGE_VIEWS)
DELIVERED_SONGS_SQL = csv_rows_sql("song_csv_lines", SONG_SCHEMA)
DELIVERED_STATES_SQL = csv_rows_sql("state_csv_lines", STATE_SCHEMA)
