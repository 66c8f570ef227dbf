"""Edge lists and items as plain text: one ``u,v`` or one integer per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    replace,
    substr,
    url_decode,
    url_encode,
    when,
)

from tallymesh.arguments import require_choice
from tallymesh.functions.parsing import (
    is_blank,
    parse_edge,
    parse_item,
    assert_condition,
)
from tallymesh.storage import files

# Each file is stored as shards in a ``shards_of=@<name>`` partition to allow parallel writes.
# The "@" stops Spark from inferring an empty name as null or a numeric name as a number.
_SHARDS_OF = "shards_of"

# Percent-encoding used in shards for characters a text reader would strip or treat as line breaks.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\ufeff": "%EF%BB%BF"}


def _escape_line(line: Column) -> Column:
    for character, escape in _ESCAPES.items():
        line = replace(line, lit(character), lit(escape))
    return line


def _unescape_line(line: Column) -> Column:
    for character, escape in reversed(_ESCAPES.items()):
        line = replace(line, lit(escape), lit(character))
    return line


def write_text_files(lines_df: DataFrame, path: str, order: str | None = None) -> None:
    """Write ``file_name, line`` rows as plain text files in a new directory.

    If ``order`` is given, each file is written as a single shard sorted by that column, and
    modification times are set so that a stream reads the files in name order.
    """
    output_df = lines_df.withColumn(
        _SHARDS_OF, concat(lit("@"), url_encode("file_name"))
    )
    if order:
        output_df = output_df.repartition(_SHARDS_OF).sortWithinPartitions(
            _SHARDS_OF, order
        )
    output_df.select(_SHARDS_OF, _escape_line(col("line"))).write.partitionBy(
        _SHARDS_OF
    ).text(path)
    if order:
        for position, file_path in enumerate(
            files.glob_paths(lines_df.sparkSession, f"{path}/*/part-*"), 1
        ):
            files.set_stream_order(lines_df.sparkSession, file_path, position)


def with_file_name(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``file_name, line`` and ``extra_cols`` from a batch or streaming text source."""
    if _SHARDS_OF in text_df.columns:
        encoded_name = substr(_SHARDS_OF, lit(2))
        line = _unescape_line(col("value"))
    else:
        encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        line = col("value")
    return text_df.select(
        url_decode(encoded_name).alias("file_name"), line.alias("line"), *extra_cols
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name, line`` from a text file, directory or glob."""
    return with_file_name(spark.read.text(path))


def parse_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with ``src, dst, malformed``; ``malformed`` holds unparseable lines."""
    src, dst = parse_edge(col("line"))
    is_malformed = col("src").isNull() | col("dst").isNull()
    return _mark_malformed(lines_df.withColumns({"src": src, "dst": dst}), is_malformed)


def parse_item_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with ``item, malformed``; ``malformed`` holds non-integer lines."""
    parsed_df = lines_df.withColumn("item", parse_item(col("line")))
    return _mark_malformed(parsed_df, col("item").isNull())


def _mark_malformed(parsed_df: DataFrame, is_malformed: Column) -> DataFrame:
    line = coalesce("line", lit(""))
    return parsed_df.withColumn("malformed", when(is_malformed, line)).drop("line")


def get_valid_records(parsed_df: DataFrame, on_error: str = "fail") -> DataFrame:
    """Return the successfully parsed records. ``on_error`` is ``"fail"`` or ``"drop"``."""
    require_choice(("fail", "drop"), on_error=on_error)
    is_valid = col("malformed").isNull()
    if on_error == "fail":
        source_name = (
            col("file_name") if "file_name" in parsed_df.columns else lit("the input")
        )
        message = format_string("malformed line in %s: '%s'", source_name, "malformed")
        is_valid = assert_condition(is_valid, message)
    return parsed_df.filter(is_valid).drop("malformed")


def read_edges(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read raw edge records from text files as ``file_name, src, dst``.

    Fields after the second are ignored. Unless ``on_error`` is ``"drop"``, a malformed line fails
    the job and is included in the error message.
    """
    return get_valid_records(parse_edge_lines(read_lines(spark, path)), on_error)


def validate_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Count valid edge records and each type of malformed line per ``file_name``.

    ``short_lines`` have text but no comma; ``bad_number_lines`` have a comma but do not parse as
    two integers. ``loadable`` indicates whether a strict ``read_edges`` would accept the file.
    """
    malformed = col("malformed")
    return (
        parse_edge_lines(lines_df)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(malformed.isNull()).alias("edge_records"),
            count_if(is_blank(malformed)).alias("blank_lines"),
            count_if(~is_blank(malformed) & ~malformed.contains(",")).alias(
                "short_lines"
            ),
            count_if(malformed.contains(",")).alias("bad_number_lines"),
            (count(malformed) == 0).alias("loadable"),
        )
    )
