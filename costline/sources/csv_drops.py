"""Read and parse the telemetry CSV files that projects deliver, each in its own format.

Spark's CSV reader matches columns by position, supports only one null token and does not
report the line number of a malformed record. The files are therefore read as numbered
lines and parsed with column expressions, so that every line can be audited.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costline import schemas
from costline.functions.columns import evaluate_once, explode_structs, named_struct
from costline.schemas import FILE_LINE_KEY, TELEMETRY_FIELDS
from costline.skew.panel import Panel
from costline.sources.files import require_path
from costline.workspace import spool

# Strings that senders use to represent a missing value.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

# Matches a field and its leading comma, anchored to the end of the previous match. Possessive
# quantifiers keep matching linear and avoid a stack overflow on long fields.
_FIELD_PATTERN = r'\G,("(?:[^"]++|"")*+"|[^",][^,]*+|)(?=,|\z)'
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_BOM_PATTERN = r"\A\x{FEFF}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as rows of ``file_name``, ``line_no`` and ``line_text``.

    Spark reads a large file in several splits. Lines are numbered within each split and
    then offset by the line count of the preceding splits.
    """
    lines_df = spool(
        spark.read.text(require_path(spark, path)).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("piece")
    )
    split_offsets_df = (
        lines_df.groupBy("file_name", "piece")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name", "piece", (running_count - F.col("last_serial")).alias("shift")
        )
    )
    return lines_df.join(split_offsets_df, ["file_name", "piece"]).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def _parse_double(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def _parse_long(text: Column) -> Column:
    # Cast directly to long where possible, since a double cannot represent every long exactly.
    digits = F.regexp_replace(text, r"\.0*\z", "")
    as_long = F.when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("long"))
    as_double = _parse_double(text)
    return as_long.otherwise(
        F.when(as_double == F.rint(as_double), as_double.try_cast("long"))
    )


def _flag(text: Column) -> Column:
    return F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)


_PARSERS_BY_TYPE = {
    schemas.DOUBLE: _parse_double,
    schemas.LONG: _parse_long,
    schemas.BOOLEAN: _flag,
}


def _get_header_positions(lines_df: DataFrame) -> DataFrame:
    """Return the column positions for each file whose header has exactly the telemetry fields."""
    header_names = F.split(F.regexp_replace("line_text", _BOM_PATTERN, ""), ",")
    positions = F.transform(
        F.lit(list(TELEMETRY_FIELDS)),
        lambda field: F.array_position("names", field).cast("int"),
    )
    return (
        lines_df.where(F.col("line_no") == 1)
        .select("file_name", header_names.alias("names"))
        .where(F.sort_array("names") == F.lit(sorted(TELEMETRY_FIELDS)))
        .select("file_name", positions.alias("_positions"))
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    regex_fields = evaluate_once(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)),
        lambda fields: F.when(
            F.array_join(fields, ",") == line, F.transform(fields, unquote)
        ),
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def _parse_record(values: Column) -> Column:
    """Cast string values to the telemetry schema, setting ``reason`` if any fails to parse."""
    raw_cols = {name: values[index] for index, name in enumerate(TELEMETRY_FIELDS)}
    typed_cols = {
        field.name: _PARSERS_BY_TYPE[field.dataType](raw_cols[field.name])
        for field in schemas.TELEMETRY_SCHEMA
        if field.dataType in _PARSERS_BY_TYPE
    }

    def validate(fields: Column) -> Column:
        failures = [
            raw_cols[name].isNotNull() & fields[name].isNull() for name in typed_cols
        ]
        return named_struct(
            reason=F.when(F.greatest(*failures), "unreadable_value"), fields=fields
        )

    return evaluate_once(named_struct(**(raw_cols | typed_cols)), validate)


def _parse_line(line: Column, positions: Column) -> Column:
    """Parse a line into a struct of its rejection ``reason``, if any, and its ``fields``."""

    def reject(reason: str) -> Column:
        return named_struct(reason=F.lit(reason), fields=F.lit(None))

    def parse_fields(fields: Column) -> Column:
        reordered = F.transform(
            positions, lambda position: F.try_element_at(fields, position)
        )
        values = F.transform(
            reordered, lambda value: F.when(~value.isin(*NULL_TOKENS), value)
        )
        return (
            F.when(fields.isNull(), reject("bad_quoting"))
            .when(F.size(fields) != len(TELEMETRY_FIELDS), reject("wrong_field_count"))
            .otherwise(evaluate_once(values, _parse_record))
        )

    parsed = evaluate_once(_split_fields(line), parse_fields)
    return F.when(positions.isNull(), reject("bad_header")).otherwise(parsed)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse every line. Data lines get either their telemetry fields or a rejection ``reason``.

    ``is_data`` is false for the header and for empty lines, and ``header_ok`` indicates
    whether the line's file has a valid header.
    """
    line = F.col("line_text")
    positions = F.col("_positions")
    is_data = (F.col("line_no") != 1) & line.isNotNull() & (line != "")
    joined_df = (
        Panel.of(lines_df, ("file_name",)).join(_get_header_positions(lines_df)).rows
    )
    # Parse each line once: the optimizer cannot inline a generator's input into every filter.
    parsed_df = joined_df.select(
        *lines_df.columns,
        positions.isNotNull().alias("header_ok"),
        is_data.alias("is_data"),
        explode_structs(F.when(is_data, _parse_line(line, positions))),
    )
    return parsed_df.select("*", "fields.*").drop("fields")


def is_accepted() -> Column:
    """Return a predicate that is true for data lines that parsed successfully."""
    return F.col("is_data") & F.col("reason").isNull()


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed raw reports, keyed by file name and line number."""
    return parsed_df.where(is_accepted()).select(*FILE_LINE_KEY, *TELEMETRY_FIELDS)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the data lines that failed to parse, with their raw text and rejection reason."""
    return parsed_df.where(F.col("reason").isNotNull()).select(
        *FILE_LINE_KEY, "line_text", "reason"
    )


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's header validity and its accepted, rejected and duplicate line counts."""
    accepted = is_accepted()
    rejected = F.col("reason").isNotNull()
    distinct_count = F.count_distinct(F.when(accepted, F.col("line_text")))
    return parsed_df.groupBy("file_name").agg(
        F.bool_or("header_ok").alias("header_ok"),
        F.count_if("is_data").alias("data_lines"),
        F.count_if(accepted).alias("accepted_lines"),
        F.count_if(rejected).alias("rejected_lines"),
        F.min(F.when(rejected, F.col("line_no"))).alias("first_rejected_line"),
        (F.count_if(accepted) - distinct_count).alias("repeated_lines"),
    )
