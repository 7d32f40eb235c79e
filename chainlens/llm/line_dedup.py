"""Remove boilerplate lines: those that a large part of one host's pages share.

Pages are grouped by host, and pages with the same set of lines count as one. A
line's ratio is the share of the host's other pages that contain it too, so a line
of one page, or of copies of one page, has the ratio 0. Lines above ``max_ratio``
go. Spark combines all counts before the shuffle, so neither a large host nor a
frequent line burdens one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.session import materialize

MAX_RATIO = 0.05
BLANKS = " \t\r\f\v"


def boilerplate_lines(pages: DataFrame, host: str, text: str, max_ratio: float = MAX_RATIO) -> DataFrame:
    """``host, line_hash, pages, ratio`` of the lines above ``max_ratio``.

    Lines are compared without surrounding white space; blank lines never
    count. Pages with a null host form one host. There can be at most
    (lines of a page) / ``max_ratio`` such lines for each host, and one page more.
    """
    lines = F.array_sort(F.array_distinct(_line_hashes(F.col(text))))
    distinct = pages.where(F.col(text).isNotNull()).select(F.col(host).alias("host"), lines.alias("lines")).distinct()
    totals = distinct.groupBy(F.col("host").alias("total_host")).agg(F.count(F.lit(1)).alias("host_pages")).where("host_pages > 1")
    counted = distinct.select("host", F.explode("lines").alias("line_hash")).groupBy("host", "line_hash").agg(F.count(F.lit(1)).alias("pages"))
    return (counted.where("pages > 1").join(totals, F.col("host").eqNullSafe(F.col("total_host")))
            .select("host", "line_hash", "pages", ((F.col("pages") - 1) / (F.col("host_pages") - 1)).alias("ratio"))
            .where(F.col("ratio") > max_ratio))


def _line_hashes(text: Column) -> Column:
    """A hash for each line that isn't blank."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.xxhash64(line))


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO) -> DataFrame:
    """``pages`` with boilerplate lines removed from ``text``; all rows and other columns stay.

    The ratio alone decides, even if nothing else is left of a page. Near copies of a page count one by one, so on a host
    of few pages their common lines may go. Null and empty texts stay as they are.
    """
    found = boilerplate_lines(pages, host, text, max_ratio)
    # Written out, so that the join below is planned by the table's true size and a large host can be split.
    by_host = materialize(found.groupBy("host").agg(F.collect_set("line_hash").alias("lines")), "boilerplate")
    names = {name: f"page_{i}" for i, name in enumerate(pages.columns)}
    renamed = pages.toDF(*names.values())
    body = F.col(names[text])
    kept = F.array_join(F.filter(F.split(body, "\n"), lambda line: ~F.array_contains("lines", F.xxhash64(F.btrim(line, F.lit(BLANKS))))), "\n")
    cleaned = renamed.join(by_host, F.col(names[host]).eqNullSafe(F.col("host")), "left")
    return cleaned.select(*[(F.when(F.col("lines").isNotNull(), kept).otherwise(body) if name == text else F.col(as_name)).alias(name)
                            for name, as_name in names.items()])
