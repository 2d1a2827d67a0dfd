"""Headerless ``title<TAB>text`` corpus files.

Lines are handled as a table ``corpus_file, line_no, line`` (1-based line
numbers within each file). Field 0 is the title, field 1 the text; further
fields are ignored. Nothing is trimmed or unquoted: double quotes, a leading
byte order mark and a trailing CR stay part of the values. A line without a
tab (blank lines included) is malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesline.functions.text import flatten_text, tsv_safe
from bayesline.operators.ids import dense_positions

def _has_tab() -> F.Column:
    return F.instr(F.col("line"), "\t") > 0


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """Read TSV corpus text files into ``corpus_file, line_no, line``.

    Files are split across tasks as usual; line numbers are restored from the
    file, the split's start offset and the row's position inside its split,
    turned into dense positions per file without any single-task step.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("corpus_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_tag"),
        F.col("value").alias("line"),
    )
    numbered = dense_positions(raw, ["corpus_file", "_block", "_tag"], "_pos")
    first = numbered.groupBy("corpus_file").agg(F.min("_pos").alias("_first"))
    return numbered.join(first, "corpus_file").select(
        "corpus_file",
        (F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def parse_corpus_lines(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """``corpus_file, line_no, title, text`` for every line with a tab.

    ``on_malformed="fail"`` stops the job at the first line without a tab,
    naming its file and line; ``"drop"`` skips such lines (list them with
    :func:`quarantine_corpus_lines`).
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    fields = F.split(F.col("line"), "\t", -1)
    if on_malformed == "drop":
        valid = lines.where(_has_tab())
    else:
        valid = lines.withColumn(
            "line",
            F.when(
                ~_has_tab(),
                F.raise_error(
                    F.concat(
                        F.lit("malformed corpus line (no tab) at "),
                        F.col("corpus_file"),
                        F.lit(":"),
                        F.col("line_no").cast("string"),
                    )
                ),
            ).otherwise(F.col("line")),
        )
    return valid.select(
        "corpus_file",
        "line_no",
        F.get(fields, 0).alias("title"),
        F.get(fields, 1).alias("text"),
    )


#: A field in quotes that end it right before a tab or the line's end, or else all up to the next tab. The first
#: way that fits is final, so a quoted field is never read again as a literal one.
_FIELD = r'(?>"((?:[^"]++|"")*+)"(?=\t|\z)|([^\t]*+))'
_QUOTED_LINE = rf"\A{_FIELD}\t{_FIELD}"


def parse_quoted_lines(lines: DataFrame) -> DataFrame:
    """``corpus_file, line_no, title, text`` of lines as spreadsheets export
    them: a field in double quotes may hold tabs, and doubled quotes for single
    ones. A field whose quotes do not end it is literal, as in
    :func:`parse_corpus_lines`; lines of one field are skipped."""

    def field(first_group: int) -> F.Column:
        group = lambda i: F.regexp_extract("line", _QUOTED_LINE, i)  # empty where the other way fitted
        return F.concat(F.replace(group(first_group), F.lit('""'), F.lit('"')), group(first_group + 1))

    return lines.where(F.col("line").rlike(_QUOTED_LINE)).select("corpus_file", "line_no", field(1).alias("title"), field(3).alias("text"))


def quarantine_corpus_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as title and text, with reason ``no_tab``."""
    return lines.where(~_has_tab()).select(
        "corpus_file", "line_no", "line", F.lit("no_tab").alias("reason")
    )


def corpus_line(title: str = "title", text: str = "text") -> F.Column:
    """The TSV line written for a (title, text) pair: line feeds in the text
    are deleted, tabs and CRs become spaces, a null text is empty."""
    safe_title = tsv_safe(flatten_text(F.coalesce(F.col(title), F.lit(""))))
    safe_text = tsv_safe(flatten_text(F.coalesce(F.col(text), F.lit(""))))
    return F.concat(safe_title, F.lit("\t"), safe_text)


def write_corpus_files(df: DataFrame, path: str, title: str = "title", text: str = "text") -> None:
    """Write ``title<TAB>text`` lines as UTF-8 text files, no header, quoting
    or escaping, replacing earlier output at ``path``."""
    df.select(corpus_line(title, text).alias("value")).write.mode("overwrite").option(
        "lineSep", "\n"
    ).text(path)
