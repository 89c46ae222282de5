"""Parsing delivered ``url,label`` CSV feeds into clean rows and a quarantine.

Every line is classified by column expressions alone -- no per-row Python,
no shuffle -- so ingest runs where the lines are read. A line's fate:

* ``header``     line 1 of its file (yields nothing);
* ``blank``      empty once a trailing carriage return is removed;
* ``corrupt``    not exactly two fields, or a label that is not an optional
                 minus sign and digits (a repeated header line lands here);
* ``null_url``   empty first field;
* ``null_label`` empty second field;
* ``bad_label``  an integer other than 0 or 1;
* ``accepted``   everything else.

Fields are comma-separated; a field wrapped in double quotes may hold commas
and loses its quotes (a doubled quote inside stands for one quote); an empty
field is NULL. A line starting with ``#`` is data, not a comment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# A field after its comma: wrapped in quotes up to the next comma or the end, or else whatever holds no comma.
# Possessive quantifiers keep the search linear and its stack flat, however many quotes a line has.
FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
INTEGER_TEXT = r"^-?[0-9]+\z"
OUTCOMES = ["header", "blank", "accepted", "corrupt", "null_url", "null_label", "bad_label"]
REJECT_REASONS = ["corrupt", "null_url", "null_label", "bad_label"]


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) >= 2)
    body = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, body).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def csv_fields(text: Column) -> Column:
    """The fields of one CSV line, quotes removed, empty fields NULL."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1)), _unquote)


def classify_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no"
                   ) -> DataFrame:
    """Adds ``outcome``, ``url`` and ``label`` (int, for accepted lines) to each line.

    The cleaned text and its fields are computed once, in their own
    projection, and every rule reads them.
    """
    staged = (lines.withColumn("__text", without_cr(F.col(line_col)))
              .withColumn("__fields", csv_fields(F.col("__text"))))
    n = F.size("__fields")
    url = F.element_at("__fields", 1)
    label_text = F.when(n >= 2, F.element_at("__fields", 2))
    label_num = F.expr("try_cast(try_element_at(__fields, 2) AS DECIMAL(38, 0))")
    outcome = (F.when(F.col(line_no_col) == 1, "header")
               .when(F.col("__text") == "", "blank")
               .when((n != 2) | (label_text.isNotNull() & ~label_text.rlike(INTEGER_TEXT)),
                     "corrupt")
               .when(url.isNull(), "null_url")
               .when(label_text.isNull(), "null_label")
               .when(~F.coalesce(label_num.isin(0, 1), F.lit(False)), "bad_label")
               .otherwise("accepted"))
    accepted = F.col("outcome") == "accepted"
    return (staged.withColumn("outcome", outcome)
            .withColumn("url", F.when(accepted, url))
            .withColumn("label", F.when(accepted, label_num.cast("int")))
            .drop("__text", "__fields"))


def classify_by_header(lines: DataFrame) -> DataFrame:
    """Adds ``outcome``, ``url`` and ``label`` to each line, columns being found by the file's own header.

    Line 1 of a file names its columns; ``url`` and ``label`` may stand in any
    position and case, among any others. A file without line 1, or without
    exactly one column of each name, has outcome ``bad_file`` on all its lines.
    Lines with another number of fields than their header are ``corrupt``;
    the other outcomes are those of ``classify_lines``.
    """
    def place(name: str) -> Column:
        once = F.size(F.filter("__names", lambda n: n == name)) == 1
        return F.when(once, F.array_position("__names", name)).cast("int")

    bare = F.regexp_replace(without_cr(F.col("line")), "^\ufeff", "")
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", F.transform(csv_fields(bare), F.lower).alias("__names"))
               .select("file_name", F.size("__names").alias("__width"), place("url").alias("__url"),
                       place("label").alias("__label")))
    staged = (lines.join(headers, "file_name", "left").withColumn("__text", without_cr(F.col("line")))
              .withColumn("__fields", csv_fields(F.col("__text"))))
    url, label = F.try_element_at("__fields", F.col("__url")), F.try_element_at("__fields", F.col("__label"))
    number = label.try_cast("decimal(38,0)")
    outcome = (F.when(F.col("__url").isNull() | F.col("__label").isNull(), "bad_file")
               .when(F.col("line_no") == 1, "header")
               .when(F.col("__text") == "", "blank")
               .when((F.size("__fields") != F.col("__width")) | (label.isNotNull() & ~label.rlike(INTEGER_TEXT)), "corrupt")
               .when(url.isNull(), "null_url")
               .when(label.isNull(), "null_label")
               .when(~F.coalesce(number.isin(0, 1), F.lit(False)), "bad_label")
               .otherwise("accepted"))
    accepted = F.col("outcome") == "accepted"
    return (staged.withColumn("outcome", outcome)
            .select(*lines.columns, "outcome", F.when(accepted, url).alias("url"),
                    F.when(accepted, number.cast("int")).alias("label")))


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Clean labelled rows: ``file_name, line_no, url, label``."""
    return classified.where(F.col("outcome") == "accepted").select(
        "file_name", "line_no", "url", "label")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, text and reason."""
    return classified.where(F.col("outcome").isin(*REJECT_REASONS)).select(
        "file_name", "line_no", "line", F.col("outcome").alias("reason"))


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Lines per outcome (only outcomes that occur)."""
    return classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def raw_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Header-less reading: every non-empty line is a row of text fields ``_c0``, ``_c1``."""
    text = without_cr(F.col(line_col))
    fields = csv_fields(text)
    return (lines.where(text != "")
            .select("file_name", "line_no", F.element_at(fields, 1).alias("_c0"),
                    F.try_element_at(fields, F.lit(2)).alias("_c1")))


def read_feed_files(spark: SparkSession, path: str, name_from_folder: bool = False
                    ) -> DataFrame:
    """Read delivered CSV files as ``(file_name, line_no, line)``, splitting large files.

    Lines are read in parallel file splits (only ``\n`` ends a line, so a
    trailing carriage return stays for the parser to remove). A split's rows
    come out in file order with increasing ids, so a line's number is the
    number of lines in earlier splits of the same file plus its place in its
    own split. Those per-split counts form a table of one row per split --
    bounded by file size over split size -- whose running sums per file are
    joined back; no file is ever read by a single task. The file name is the
    file's own, or with ``name_from_folder`` the value of the
    ``file_name=<name>`` folder holding it.
    """
    return number_lines(raw_lines(spark.read, path, name_from_folder))


def raw_lines(reader: DataFrameReader | DataStreamReader, path: str, name_from_folder: bool = False) -> DataFrame:
    """Lines with what ``number_lines`` needs, from a batch or a streaming reader."""
    schema = "value string, file_name string" if name_from_folder else "value string"
    name = F.col("file_name") if name_from_folder else F.col("_metadata.file_name")
    return (reader.schema(schema).option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    name.alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.col("value").alias("line")))


def number_lines(raw: DataFrame) -> DataFrame:
    """Line numbers from ``(file_path, file_name, block_start, line)`` rows, in file order within each split (``block_start``)."""
    raw = raw.withColumn("seq", F.monotonically_increasing_id())
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "block_start", "first_seq",
                            F.coalesce(F.sum("lines").over(earlier), F.lit(0))
                            .alias("lines_before"))
    numbered = raw.join(offsets, ["file_path", "block_start"], "inner")
    return numbered.select(
        "file_name",
        (F.col("lines_before") + (F.col("seq") - F.col("first_seq")) + 1).alias("line_no"),
        "line")


def write_ingest(classified: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the clean table, the quarantine and outcome counts as Parquet.

    Returns their paths; fails rather than replace existing output.
    """
    paths = {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine",
             "outcomes": f"{out_dir}/outcomes"}
    accepted_rows(classified).write.parquet(paths["clean"])
    quarantine_rows(classified).write.parquet(paths["quarantine"])
    outcome_counts(classified).coalesce(1).write.parquet(paths["outcomes"])
    return paths


LABELLED_CSV_SCHEMA = "url string, label int, _corrupt_record string"


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``url,label`` CSV files with Spark's CSV reader and a declared schema.

    The header line of each file is skipped, quoted fields may hold commas,
    ``#`` starts data rather than a comment, and a line that does not fit the
    schema is kept whole in ``_corrupt_record`` instead of failing the read
    or silently shifting columns. The file each row came from is ``file_name``.
    """
    reader = (spark.read.schema(LABELLED_CSV_SCHEMA).option("header", "true")
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
              .option("encoding", "UTF-8"))
    return reader.csv(path).select("url", "label", "_corrupt_record",
                                   F.col("_metadata.file_path").alias("file_path"))
