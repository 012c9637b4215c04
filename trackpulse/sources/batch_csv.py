"""Read and write plays as CSV, the staging and export format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.functions.arrays import any_of
from trackpulse.functions.text import null_if_empty, parse_post_id
from trackpulse.functions.times import parse_csv_time
from trackpulse.schemas import PLAY_COLUMNS, PLAY_TYPES, PLAYS_SCHEMA

# Quoted fields may span lines, so files are not splittable and must stay small.
RECORDS_PER_FILE = 250_000

# CSV dialect: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timeZone": "UTC",
}

# The only column whose CSV header differs from its name in the table.
_COLUMN, _HEADER = "text_tweet", "text"

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'\G({_QUOTED_FIELD_PATTERN}|[^,"][^,]*+|),'
_INTEGER_PATTERN = r"\A([+-]?[0-9]+)(\.0*)?\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def csv_folder(location: str) -> str:
    """Return the CSV subdirectory, which can be overwritten without affecting other files."""
    return f"{location}/csv"


def write_batch_csv(
    plays: DataFrame, location: str, batch_id: str | None = None
) -> None:
    """Write plays as CSV files with a header, overwriting any previous CSV output.

    If ``batch_id`` is given, the files are written to that partition and form a single batch.
    """
    records = plays.select(*PLAY_COLUMNS).withColumnRenamed(_COLUMN, _HEADER)
    if batch_id:
        writer = records.withColumn("batch_id", F.lit(batch_id)).write.partitionBy(
            "batch_id"
        )
    else:
        writer = records.write
    writer = writer.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.option("partitionOverwriteMode", "static").mode("overwrite").csv(
        csv_folder(location)
    )


def read_batch_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read the output of ``write_batch_csv`` by column position, failing on malformed records.

    For files from other sources, use ``read_csv_lines`` and ``parse_batch_lines``.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
    schema = PLAYS_SCHEMA.replace(_COLUMN, _HEADER)
    records = reader.csv(csv_folder(location), schema, recursiveFileLookup=True)
    return records.withColumnRenamed(_HEADER, _COLUMN)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(field.startswith('"'), unquoted).otherwise(field))


def _cast_field(raw_value: Column, dtype: str) -> Column:
    """Cast a string field to ``dtype``, returning null if the value is invalid."""
    if dtype == "bigint":
        return parse_post_id(raw_value)
    if dtype == "timestamp":
        return parse_csv_time(raw_value)
    if dtype == "int":
        return F.regexp_extract(raw_value, _INTEGER_PATTERN, 1).try_cast("int")
    if dtype == "float":
        number = raw_value.try_cast("float")
        return F.when(
            raw_value.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return raw_value


def parse_batch_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse staged records into plays. Invalid records get a ``problem`` and null play columns.

    Skips header lines and returns file_name, line_no, csv_text, any ``passthrough_cols``, problem
    and the play columns. Fields map to columns by position, and the last field may be omitted.
    Records are split with a regex because Spark's CSV reader does not report why a record is
    invalid and is too permissive for this table.
    """
    base_cols = ["file_name", "line_no", "csv_text", *passthrough_cols]
    # Wrap each step in a generator (explode or inline) so that it is not re-evaluated per use.
    tokens = F.regexp_extract_all(
        F.concat("csv_text", F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    split = lines.filter("line_no > 1").select(
        *base_cols, F.explode(F.array(tokens)).alias("pieces")
    )
    is_fully_parsed = F.array_join("pieces", ",") == F.col("csv_text")
    n_missing = len(PLAY_COLUMNS) - F.size("pieces")
    fields_df = split.select(
        *base_cols,
        (is_fully_parsed & n_missing.between(0, 1)).alias("fits"),
        F.explode(F.array(F.transform("pieces", _unquote))).alias("fields"),
    )

    raw_cols = {name: F.get("fields", i) for i, name in enumerate(PLAY_COLUMNS)}
    values = [
        _cast_field(raw_cols[name], dtype).alias(name)
        for name, dtype in PLAY_TYPES.items()
    ]
    typed_df = fields_df.select("*", F.inline(F.array(F.struct(*values))))

    has_cast_error = any_of(
        raw.isNotNull() & F.isnull(name) for name, raw in raw_cols.items()
    )
    reject_reason = (
        F.when(~F.col("fits"), "field_count")
        .when(F.isnull("id_tweet"), "bad_id")
        .when(has_cast_error, "bad_value")
    )
    is_valid = F.isnull("problem")
    play_cols = [F.when(is_valid, F.col(name)).alias(name) for name in PLAY_COLUMNS]
    return typed_df.withColumn("problem", reject_reason).select(
        *base_cols, "problem", *play_cols
    )
