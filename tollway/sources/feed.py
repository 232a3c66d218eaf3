"""Parsing of the raw text feed into typed 15-field records.

A line is stripped of leading and trailing ASCII white space; an empty result
is a blank line.  A good line splits on commas into exactly 15 fields, each
an optional minus sign and ASCII digits (after stripping spaces and tabs)
that fits its column's integer type.  Everything else is quarantined: other
separators, non-ASCII digits, byte-order marks, decimals, empty fields and
overflowing numbers.

Parsing is a per-row projection of built-in expressions, so it runs inside
whole-stage code generation, in batch and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollway import schema as S

# White space stripped from the ends of lines and of fields.
LINE_EDGES = " \t\r\n"
FIELD_EDGES = " \t"
# A Java regular expression; \z anchors at the very end, where $ would also
# match before a trailing line terminator.
INTEGER = r"^-?[0-9]+\z"


def _typed_field(raw: Column, dtype: str) -> Column:
    field = F.btrim(raw, F.lit(FIELD_EDGES))
    return F.when(field.rlike(INTEGER), field.try_cast(dtype))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse every line: ``line_no, file, line, status`` plus the 15 typed fields.

    ``status`` is ``good``, ``bad`` or ``blank``; typed fields are null
    unless the line is good, and the raw text is kept only for lines that
    are not good (the quarantine needs it; good lines live on as fields).
    """
    stripped = F.btrim("line", F.lit(LINE_EDGES))
    parts = F.split(stripped, ",", -1)
    fields = [
        _typed_field(F.get(parts, F.lit(i)), "bigint" if name in S.LONG_REPORT_COLUMNS else "int").alias(name)
        for i, name in enumerate(S.REPORT_COLUMNS)
    ]
    parsed = feed.select(
        "line_no", "file", "line", (stripped == "").alias("blank"), (F.size(parts) == len(S.REPORT_COLUMNS)).alias("n_ok"),
        *fields,
    )
    all_ok = F.col("n_ok")
    for name in S.REPORT_COLUMNS:
        all_ok = all_ok & F.col(name).isNotNull()
    status = F.when(F.col("blank"), "blank").when(all_ok, "good").otherwise("bad")
    out = parsed.withColumn("status", status)
    return out.select(
        "line_no", "file", F.when(F.col("status") != "good", F.col("line")).alias("line"), "status",
        *[F.when(F.col("status") == "good", F.col(n)).alias(n) for n in S.REPORT_COLUMNS],
    )


def good_records(parsed: DataFrame) -> DataFrame:
    """Good lines as typed records: ``line_no`` and the 15 fields."""
    return parsed.where(F.col("status") == "good").select("line_no", *S.REPORT_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines with their number, file and text."""
    return parsed.where(F.col("status") == "bad").select("line_no", "file", "line")


def write_feed_ingest(feed: DataFrame, out: str) -> DataFrame:
    """Parse the feed and write every line once, in a folder per status; return what was written.

    :func:`good_records`, :func:`bad_lines` and :func:`feed_counts` of the
    result read only the folders they need.
    """
    parsed = parse_feed(feed)
    parsed.write.mode("overwrite").partitionBy("status").parquet(out)
    return feed.sparkSession.read.schema(parsed.schema).parquet(out)


def feed_counts(parsed: DataFrame) -> DataFrame:
    """Number of good, bad and blank lines, as one row."""
    return parsed.agg(
        F.count_if(F.col("status") == "good").cast("long").alias("good"),
        F.count_if(F.col("status") == "bad").cast("long").alias("bad"),
        F.count_if(F.col("status") == "blank").cast("long").alias("blank"),
    )


def _duck_field(i: int, dtype: str) -> str:
    f = f"regexp_replace(parts[{i + 1}], '^[ \\t]+|[ \\t]+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS {dtype}) END"


REPORT_FEED_INGEST_SQL = (
    "WITH s AS (SELECT line_no, regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS t FROM report_feed),\n"
    "p AS (SELECT line_no, string_split(t, ',') AS parts FROM s WHERE t <> ''),\n"
    "f AS (SELECT line_no, len(parts) AS n, "
    + ", ".join(
        f"{_duck_field(i, 'BIGINT' if n in S.LONG_REPORT_COLUMNS else 'INTEGER')} AS {n}"
        for i, n in enumerate(S.REPORT_COLUMNS)
    )
    + " FROM p)\n"
    "SELECT line_no, " + ", ".join(S.REPORT_COLUMNS) + " FROM f WHERE n = 15 AND "
    + " AND ".join(f"{n} IS NOT NULL" for n in S.REPORT_COLUMNS)
)
