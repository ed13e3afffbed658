"""Tables in text files: delimited records and word vectors.

Files are scanned line by line, and every line ends up in exactly one of two tables:
records that fit the declared schema, and the others, unchanged, with their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Where the parser leaves a line that it cannot read.
REJECTED = "__rejected"


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = True, encoding: str = "UTF-8",
                   times: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of delimited files, compressed or not.

    A record has exactly the fields of ``schema``, and each that is not empty reads as its column's
    type; empty fields are null.  ``header`` lines, the column names in order, belong to
    neither table.  Records may be quoted but not go over a line's end.  ``encoding`` is UTF-8,
    ISO-8859-1 or US-ASCII.

    Both tables come from ``parsed_lines``: while that frame is persisted, they read no file and parse nothing.
    """
    lines = parsed_lines(spark, path, schema, sep, header, encoding, times)
    fits = F.col(REJECTED).isNull()
    return lines.where(fits).select(*schema.names), lines.where(~fits).select(f"{REJECTED}.*")


def parsed_lines(spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = True, encoding: str = "UTF-8",
                 times: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> DataFrame:
    """The fields of every line that is no header, and for lines that are no records the line and its file in ``REJECTED``."""
    # The scan leaves a line's bytes as they are, so other encodings are read from them.
    lines = spark.read.text(path).select(F.decode(F.col("value").cast("binary"), encoding).alias("value"), F.col("_metadata.file_path").alias("file"))
    if header:
        lines = lines.where(F.col("value") != sep.join(schema.names))
    options = {"sep": sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": REJECTED, "timestampNTZFormat": times, "timestampFormat": times}
    parsed = lines.withColumn("record", F.from_csv("value", f"{ddl(schema)}, {REJECTED} string", options))
    good = F.col("record").isNotNull() & F.col(f"record.{REJECTED}").isNull() & (F.trim("value") != "")
    return parsed.select(*[F.col(f"record.{c}") for c in schema.names], F.when(~good, F.struct("value", "file")).alias(REJECTED))


def ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def read_word_vectors(spark: SparkSession, path: str, size: int) -> tuple[DataFrame, DataFrame]:
    """(vectors, rejects) of files with lines of a word and ``size`` numbers, separated by single spaces.

    The first line of a file may give the number of words and the size; it belongs to
    neither table.  Of several vectors of a word the last one counts, in the order of files and lines.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("line"))
    fields = F.split("value", " ")
    # Lines of one block of a file are numbered in their order.
    first = lines.where("start = 0").groupBy("file").agg(F.min("line").alias("line")).withColumn("first", F.lit(True))
    marked = lines.join(F.broadcast(first), ["file", "line"], "left")  # one row per file
    head = F.coalesce("first", F.lit(False)) & F.col("value").rlike(rf"^[0-9]+ {size}$")
    vector = F.transform(F.slice(fields, 2, size), lambda v: v.try_cast("float"))
    parsed = marked.where(~head).withColumn("vector", F.when((F.size(fields) == size + 1) & ~F.exists(vector, lambda v: v.isNull()), vector))
    good = parsed.where("vector IS NOT NULL").groupBy(fields[0].alias("word")).agg(F.max_by("vector", F.struct("file", "start", "line")).alias("vector"))
    return good, parsed.where("vector IS NULL").select("value", "file")
