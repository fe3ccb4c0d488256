"""Reading and checking trip files as they land.

The landing table holds one row per physical line of each uploaded file
(file name, 1-based line number, raw text, arrival time).  ``checked_lines``
turns it into one row per distinct (file, line) with a verdict:

* a leading byte order mark and then one trailing carriage return are
  removed;
* empty lines and header lines are skipped;
* the rest is split as CSV (comma separated, double-quote quoting with
  ``""`` as an escaped quote; a quote inside an unquoted field is plain
  text, text after a closing quote joins the field, and a quote left open
  runs to the end of the line);
* a line is good with exactly seven fields, a non-empty trip id and a
  member id that is empty or an optional minus and digits within 64 bits.
  Otherwise the reason is ``field_count``, ``trip_id`` or ``member_id``
  (first failing check).

Everything is expressed with Spark's string functions, so checking stays
inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.sources.schemas import TRIP_HEADER, TRIPS

BOM = "\ufeff"

# One CSV field after its leading comma: a quoted field (``""`` inside is a
# quote) with any text up to the next comma after its closing quote, a
# quoted field left open to the end of the line, or plain text.  The
# quoted part is matched possessively: a doubled quote is always an
# escaped quote, never a closing quote followed by text.
CSV_FIELD = r',("(?:[^"]|"")*+"[^,]*|"(?:[^"]|"")*+\z|[^,]*)'

# A closed quoted field: its inside and the text after the closing quote.
CLOSED_QUOTED = r'^"((?:[^"]|"")*+)"(.*)\z'

MEMBER_ID_PATTERN = r"^-?[0-9]+\z"

TRIP_FIELDS = [f.name for f in TRIPS.fields]


def distinct_lines(landing: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); listed-twice files are exact copies."""
    return landing.dropDuplicates(["file_name", "line_no"])


def _field_value(field) -> F.Column:
    """The value of one raw CSV field: quotes removed and ``""`` turned into ``"``."""
    closed = F.concat(
        F.regexp_replace(F.regexp_extract(field, CLOSED_QUOTED, 1), '""', '"'),
        F.regexp_extract(field, CLOSED_QUOTED, 2),
    )
    left_open = F.regexp_replace(field.substr(F.lit(2), F.length(field)), '""', '"')
    return (
        F.when(~field.startswith('"'), field)
        .when(field.rlike(CLOSED_QUOTED), closed)
        .otherwise(left_open)
    )


def checked_lines(landing: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Every distinct landed line that is not skipped, with its fields, verdict and reason.

    Columns: file_name, line_no, line (raw), received_at, the seven trip
    fields (empty fields null, member_id as bigint), ``good`` and ``reason``
    (null for good lines).  With ``keep_skipped`` empty and header lines
    stay too, with ``good`` and ``reason`` null.
    """
    return check_lines(distinct_lines(landing), keep_skipped)


def check_lines(lines: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """``checked_lines`` without removing repeated (file_name, line_no) rows.

    Row-local, so it also runs on a stream whose repeats were removed by a
    watermarked de-duplication.
    """
    no_bom = lines.withColumn(
        "__nb", F.when(F.col("line").startswith(BOM), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    )
    text = no_bom.withColumn(
        "__text",
        F.when(F.col("__nb").endswith("\r"), F.expr("substring(__nb, 1, length(__nb) - 1)")).otherwise(
            F.col("__nb")
        ),
    ).drop("__nb")
    skipped = (F.col("__text") == "") | (F.col("__text") == TRIP_HEADER)
    kept = text.withColumn("__skip", skipped)
    if not keep_skipped:
        kept = kept.where(~F.col("__skip"))
    # a comma in front of the line makes every field start with one
    split = kept.withColumn(
        "__raw", F.regexp_extract_all(F.concat(F.lit(","), F.col("__text")), F.lit(CSV_FIELD), 1)
    )
    fields = split.withColumn(
        "__f", F.transform(F.col("__raw"), _field_value)
    ).withColumn("__n", F.size("__raw"))

    def field(i):
        v = F.col("__f").getItem(i)
        return F.when(v != "", v)

    member_text = field(6)
    member_ok = member_text.isNull() | (
        member_text.rlike(MEMBER_ID_PATTERN) & member_text.try_cast("bigint").isNotNull()
    )
    reason = (
        F.when(F.col("__skip"), F.lit(None).cast("string"))
        .when(F.col("__n") != 7, F.lit("field_count"))
        .when(field(0).isNull(), F.lit("trip_id"))
        .when(~member_ok, F.lit("member_id"))
    )
    out = fields.withColumn("reason", reason).withColumn(
        "good", F.when(~F.col("__skip"), F.col("reason").isNull())
    )
    seven = F.col("__n") == 7
    trip_cols = [F.when(seven, field(i)).alias(name) for i, name in enumerate(TRIP_FIELDS[:6])]
    trip_cols.append(F.when(F.col("good"), member_text.try_cast("bigint")).alias("member_id"))
    return out.select("file_name", "line_no", "line", "received_at", *trip_cols, "good", "reason")


def good_lines(landing: DataFrame) -> DataFrame:
    """Good landed lines: the seven trip fields plus file lineage (file_name, line_no, received_at)."""
    return checked_lines(landing).where(F.col("good")).select(
        *TRIP_FIELDS, "file_name", "line_no", "received_at"
    )


def quarantined_lines(landing: DataFrame) -> DataFrame:
    """Landed lines that fail the checks, with the reason and the raw stored text."""
    return checked_lines(landing).where(~F.col("good")).select(
        "file_name", "line_no", "line", "reason", "received_at"
    )
