"""Parsing landed CSV lines into typed records.

Landed lines arrive as ``(file_name, line_no, value, loaded_at)`` rows. Loader
retries repeat whole rows, so a *line* is one distinct ``(file_name, line_no)``
and copies count once. A line is split at every comma, with no quoting or
trimming and with empty fields kept. Lines of 21 or more fields become records:
fields 0..19 are parsed strictly as numbers (null otherwise) and field 20 is the
outcome code, verbatim. Shorter lines go to a quarantine table.

All of it is column expressions. The only shuffle is the de-duplication,
whose map-side partial aggregation collapses copies before they cross the
network, so even a line copied very many times costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import parse_number
from tessera.functions.presets import PRESETS, field_positions

MIN_FIELDS = 21
LINE_KEY = ["file_name", "line_no"]
BLANK_PATTERN = r"^[ \t\r]*$"


def split_fields(value) -> Column:
    """Split at every comma, keeping empty fields (an empty value has one field)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, ",", -1)


def field(fields: Column, i: int) -> Column:
    """Field i of a split line, or null when the line is shorter."""
    return F.get(fields, i)


LINE_COLUMNS = ["file_name", "line_no", "value", "loaded_at"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no).

    Rows sharing a line key are copies, equal in every column, so a distinct
    over the four columns keeps one row per line. It plans as a hash
    aggregate with map-side de-duplication; keeping a non-key column with
    ``first`` would need a sort-based aggregate instead.
    """
    return lines.select(*LINE_COLUMNS).distinct()


def numbers_of(value: Column, fields: Column) -> Column:
    """The numbers in fields 0..19 of a line by the rule of :func:`parse_number`, null where a field holds none.

    A plain cast takes more than that rule, but not if the fields hold only
    digits, signs, points, exponent letters and blanks. One look at the line
    tells so for all of them; only other lines have each field checked.
    """
    first = F.slice(fields, 1, MIN_FIELDS - 1)
    plain = ~F.substring_index(value, ",", MIN_FIELDS - 1).rlike(r"[^0-9.,eE \t+-]")
    return F.when(plain, first.try_cast("array<double>")).otherwise(F.transform(first, parse_number))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line), ``n_fields`` and ``numbers`` (fields 0..19 as numbers or null)."""
    return (lines.withColumn("fields", split_fields("value"))
            .withColumn("n_fields", F.size("fields").cast("int"))
            .withColumn("numbers", numbers_of(F.col("value"), F.col("fields"))))


def number(i: int) -> Column:
    """The number in field i of a line from :func:`with_fields`, or null."""
    return F.get("numbers", F.lit(i))


def valid_for(positions: list[int]) -> Column:
    """All listed fields of a line from :func:`with_fields` are numbers (the line must already have 21 fields).

    ``numbers`` stands in the condition once, so a filter that moves below the parse repeats it once only.
    """
    missing = F.transform("numbers", lambda v, i: v.isNull() & i.isin(sorted(set(positions))))
    return ~F.exists(missing, lambda m: m)


def valid_for_preset(preset: str) -> Column:
    return valid_for(field_positions(preset))


def parse_records(lines: DataFrame) -> DataFrame:
    """Typed records from distinct lines with at least 21 fields, whatever their content.

    Columns: file_name, line_no, loaded_at, n_fields, c0..c19, label_code.
    """
    parsed = with_fields(distinct_lines(lines)).where(F.col("n_fields") >= MIN_FIELDS)
    return parsed.select(
        "file_name", "line_no", "loaded_at", "n_fields",
        *[number(i).alias(f"c{i}") for i in range(20)],
        field(F.col("fields"), 20).alias("label_code"),
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with fewer than 21 fields, with the reason they cannot hold a record.

    reason is 'blank' when the value holds only spaces, tabs and carriage
    returns (or nothing), else 'short'.
    """
    short = with_fields(distinct_lines(lines)).where(F.col("n_fields") < MIN_FIELDS)
    return short.select(
        "file_name", "line_no", "loaded_at", "value", "n_fields",
        F.when(F.col("value").rlike(BLANK_PATTERN), F.lit("blank")).otherwise(F.lit("short")).alias("reason"),
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line, parsed once: key, loaded_at, value, n_fields, c0..c19 (null unless a number), label_code.

    Validity for any preset is then a null check on the parsed columns, so
    one parse serves the records, the quarantine and every preset.
    """
    parsed = with_fields(distinct_lines(lines))
    fields = F.col("fields")
    return parsed.select(
        "file_name", "line_no", "loaded_at", "value", "n_fields",
        *[number(i).alias(f"c{i}") for i in range(20)],
        field(fields, 20).alias("label_code"),
    )


def valid_parsed(parsed: DataFrame, preset: str) -> Column:
    """A parsed line is valid for a preset when it has 21 fields and every preset field is a number."""
    cond = F.col("n_fields") >= MIN_FIELDS
    for p in sorted(set(field_positions(preset))):
        cond = cond & F.col(f"c{p}").isNotNull()
    return cond


def preset_view(parsed: DataFrame, preset: str) -> DataFrame:
    """Valid lines for a preset: file_name, line_no, loaded_at, x (preset fields in order), label_code."""
    return parsed.where(valid_parsed(parsed, preset)).select(
        "file_name", "line_no", "loaded_at",
        F.array(*[F.col(f"c{p}") for p in field_positions(preset)]).alias("x"), "label_code")


def invalid_view(parsed: DataFrame, preset: str) -> DataFrame:
    """Lines failing a preset's validation, with the reason."""
    reason = (F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short"))
              .when(~valid_parsed(parsed, preset), F.lit(f"not numeric for {preset}")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "loaded_at", "value", "n_fields", "reason"))


def preset_lines(lines: DataFrame, preset: str) -> DataFrame:
    """Distinct lines valid for a preset: file_name, line_no, loaded_at, x (array), label_code."""
    valid = with_fields(distinct_lines(lines)).where((F.col("n_fields") >= MIN_FIELDS) & valid_for_preset(preset))
    return valid.select("file_name", "line_no", "loaded_at", F.array(*[number(p) for p in field_positions(preset)]).alias("x"),
                        field(F.col("fields"), 20).alias("label_code"))


def invalid_lines(lines: DataFrame, preset: str) -> DataFrame:
    """Distinct lines that fail a preset's validation, with the reason."""
    reason = (F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short"))
              .when(~valid_for_preset(preset), F.lit(f"not numeric for {preset}")))
    return (with_fields(distinct_lines(lines)).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "loaded_at", "value", "n_fields", "reason"))


def summary_by_file(lines: DataFrame) -> DataFrame:
    """Per file: rows (copies included), distinct lines, short lines, lines valid per preset."""
    long_enough = F.col("n_fields") >= MIN_FIELDS
    valid = [(long_enough & valid_for_preset(p)).alias(f"n_valid_{p}") for p in PRESETS]
    flags = with_fields(lines).select("file_name", "line_no", "loaded_at", (~long_enough).alias("n_short"), *valid)
    # lines are judged before copies are merged, so that their text stays out of the shuffle
    per_line = flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    aggs = [
        F.min("loaded_at").alias("loaded_at"),
        F.sum("n_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col(c)).alias(c) for c in flags.columns[3:]],
    ]
    return per_line.groupBy("file_name").agg(*aggs)


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose lines all equal those of an earlier file, each with that file.

    A file's content is summed up as its number of distinct lines and two sums
    over 60-bit parts of each line's SHA-256. Sums do not depend on the order
    of lines and are added up before the shuffle, however long a file is.
    """
    digest = F.sha2(F.concat_ws(":", F.col("line_no").cast("string"), "value"), 256)
    part = lambda start: F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(20,0)")
    content = ["n_lines", "sum_1", "sum_2"]
    files = (lines.select("file_name", "line_no", "loaded_at", digest.alias("digest")).distinct()
             .groupBy("file_name").agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_lines"),
                                       F.sum(part(1)).alias("sum_1"), F.sum(part(16)).alias("sum_2")))
    first = files.groupBy(*content).agg(F.min(F.struct("loaded_at", "file_name")).alias("first"))
    return files.join(first, content).where("file_name != first.file_name").select(
        "file_name", "loaded_at", F.col("first.file_name").alias("original_file"),
        F.col("first.loaded_at").alias("original_loaded_at"), "n_lines")
