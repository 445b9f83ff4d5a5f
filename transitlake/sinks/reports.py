"""Report outputs: headed CSV, Markdown pipe tables and one combined document.

Every output is a DataFrame of numbered lines ``(feed_id, report, line_no,
line)`` built on the executors; writers turn it into one file per feed.
Cell text follows one rule everywhere: counts as plain integers, doubles
with at most 15 significant digits and no exponent, NULL as empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from transitlake.functions.text import csv_field, plain_number
from transitlake.operators.reports import REPORT_COLUMNS, REPORT_ORDER_KEY, REPORTS

RULE = "----------"


def _named(c: str) -> Column:
    """A column whatever characters its name has."""
    return F.col("`" + c.replace("`", "``") + "`")


def _cell(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return plain_number(_named(c))
    return _named(c).cast("string")


def table_cells(df: DataFrame, cols: list[str], order: list[str]) -> DataFrame:
    """(feed_id, position, cells) with the cells as text, numbered within each feed by ``order``."""
    w = Window.partitionBy("feed_id").orderBy(*[_named(c).asc_nulls_first() for c in order])
    return df.select("feed_id", F.row_number().over(w).alias("position"),
                     F.array(*[F.coalesce(_cell(df, c), F.lit("")) for c in cols]).alias("cells"))


def report_cells(name: str, df: DataFrame) -> DataFrame:
    """:func:`table_cells` of one of the five reports, in display order."""
    cols, key = REPORT_COLUMNS[name], REPORT_ORDER_KEY[name]
    return table_cells(df, cols, [key, *[c for c in cols if c != key]])


def _csv_lines(cells: DataFrame) -> DataFrame:
    """(feed_id, line_no, line) of the rows below a CSV header."""
    return cells.select("feed_id", (F.col("position") + 1).cast("int").alias("line_no"),
                        F.array_join(F.transform("cells", csv_field), ",").alias("line"))


def _feed_reports(reports: dict[str, DataFrame], feeds: DataFrame) -> DataFrame:
    """Every (feed_id, report) pair that gets a file: each feed has all five."""
    names = F.explode(F.array(*[F.lit(n) for n in reports]))
    return feeds.select("feed_id", names.alias("report"))


def reports_csv(reports: dict[str, DataFrame], feeds: DataFrame) -> DataFrame:
    """CSV lines of each report of each feed: header first, then the rows."""
    frames = []
    for name, df in reports.items():
        frames.append(_csv_lines(report_cells(name, df)).select("feed_id", F.lit(name).alias("report"), "line_no", "line"))
    header = _feed_reports(reports, feeds).select(
        "feed_id", "report", F.lit(1).alias("line_no"), _header_line(",").alias("line"))
    return reduce(DataFrame.unionByName, frames, header)


def _header_line(sep: str) -> Column:
    mapping = F.create_map(*[x for n in REPORT_COLUMNS for x in (F.lit(n), F.lit(sep.join(REPORT_COLUMNS[n])))])
    return mapping[F.col("report")]


def _markdown_lines(cells: DataFrame, cols: list[str], feeds: DataFrame) -> DataFrame:
    """(feed_id, line_no, line): header, rule and rows of a table for each of ``feeds``.

    Column widths are the widest of the header and the cells per feed; every
    column but the last is padded. Widths come from one aggregation joined
    back to the rows, so no table is gathered in one place.
    """
    n = len(cols)
    widths = cells.groupBy("feed_id").agg(
        *[F.max(F.length(F.col("cells")[i])).alias(f"w{i}") for i in range(n)])
    base = feeds.join(widths, "feed_id", "left").select(
        "feed_id", *[F.greatest(F.coalesce(F.col(f"w{i}"), F.lit(0)), F.lit(len(cols[i]))).alias(f"w{i}")
                     for i in range(n)])

    def line(values: list[Column]) -> Column:
        padded = [F.rpad(values[i], F.col(f"w{i}"), " ") if i < n - 1 else values[i] for i in range(n)]
        return F.concat_ws("|", *padded)

    head = base.select("feed_id", F.lit(1).alias("line_no"), line([F.lit(c) for c in cols]).alias("line"))
    rule = base.select("feed_id", F.lit(2).alias("line_no"), F.concat_ws("|", *[
        F.concat(F.lit(":"), F.repeat(F.lit("-"), F.col(f"w{i}") - 1)) for i in range(n)]).alias("line"))
    body = cells.join(base, "feed_id", "inner").select(
        "feed_id", (F.col("position") + 2).cast("int").alias("line_no"), line([F.col("cells")[i] for i in range(n)]).alias("line"))
    return reduce(DataFrame.unionByName, [head, rule, body])


def report_markdown(reports: dict[str, DataFrame], feeds: DataFrame) -> DataFrame:
    """Left-aligned Markdown pipe table of each report of each feed."""
    return reduce(DataFrame.unionByName, [
        _markdown_lines(report_cells(name, df), REPORT_COLUMNS[name], feeds).select("feed_id", F.lit(name).alias("report"), "line_no", "line")
        for name, df in reports.items()])


def custom_report_lines(reports: dict[str, DataFrame]) -> DataFrame:
    """(feed_id, report, format, line_no, line) of any tables with feed_id, as ``csv`` and ``md``.

    Rows are ordered by all columns from left to right. Only feeds with rows get lines.
    In Markdown a pipe is escaped and a line break becomes a space.
    """
    frames = []
    for name, df in reports.items():
        cols = [c for c in df.columns if c != "feed_id"]
        feeds = df.select("feed_id").distinct()
        cells = table_cells(df, cols, cols)
        header = feeds.select("feed_id", F.lit(1).alias("line_no"), F.array_join(F.array(*[csv_field(F.lit(c)) for c in cols]), ",").alias("line"))
        flat = F.transform("cells", lambda v: F.replace(F.regexp_replace(v, "\r\n|\r|\n", " "), F.lit("|"), F.lit("\\|")))
        plain = [c.replace("|", "\\|") for c in cols]
        for kind, lines in (("csv", header.unionByName(_csv_lines(cells))), ("md", _markdown_lines(cells.withColumn("cells", flat), plain, feeds))):
            frames.append(lines.select("feed_id", F.lit(name).alias("report"), F.lit(kind).alias("format"), "line_no", "line"))
    return reduce(DataFrame.unionByName, frames)


def feed_report_document(markdown: DataFrame, feeds: DataFrame) -> DataFrame:
    """One combined Markdown document per feed: the five reports in fixed order.

    Each report contributes its title, an empty line, its table, an empty
    line, a ten-dash rule and an empty line. Line numbers run through the
    whole document, offset by the sizes of the reports before it.
    """
    order = F.create_map(*[x for i, (n, _) in enumerate(REPORTS) for x in (F.lit(n), F.lit(i))])
    titles = F.create_map(*[x for n, t in REPORTS for x in (F.lit(n), F.lit(t))])
    sizes = (markdown.groupBy("feed_id", "report").agg(F.max("line_no").alias("_n"))
             .withColumn("_i", order[F.col("report")]))
    w = Window.partitionBy("feed_id").orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
    # Each section has its table lines plus 5 framing lines.
    offsets = sizes.withColumn("_off", F.coalesce(F.sum(F.col("_n") + 5).over(w), F.lit(0)))
    table = markdown.join(offsets.select("feed_id", "report", "_off"), ["feed_id", "report"]).select(
        "feed_id", (F.col("_off") + 2 + F.col("line_no")).alias("line_no"), "line")
    frame = offsets.select("feed_id", "report", "_off", "_n", F.explode(F.array(
        F.struct(F.lit(1).alias("k"), F.concat(F.lit("## "), titles[F.col("report")]).alias("t")),
        F.struct(F.lit(2).alias("k"), F.lit("").alias("t")),
        F.struct(F.lit(3).alias("k"), F.lit("").alias("t")),
        F.struct(F.lit(4).alias("k"), F.lit(RULE).alias("t")),
        F.struct(F.lit(5).alias("k"), F.lit("").alias("t")))).alias("x"))
    frame = frame.select(
        "feed_id",
        F.when(F.col("x.k") <= 2, F.col("_off") + F.col("x.k"))
        .otherwise(F.col("_off") + 2 + F.col("_n") + F.col("x.k") - 2).alias("line_no"),
        F.col("x.t").alias("line"))
    return (table.unionByName(frame)
            .join(feeds, "feed_id", "left_semi")
            .select("feed_id", F.col("line_no").cast("int").alias("line_no"), "line"))
