"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import ColumnOrName, as_column, coalesce_zero
from salesmart.llm.rows import digest
from salesmart.operators.joins import skew_safe_join
from salesmart.sources.scratch import materialize_narrow


def drop_boilerplate(
    pages: DataFrame,
    host: ColumnOrName,
    ratio: float = 0.02,
    min_pages: int = 5,
    count_column: str | None = None,
) -> DataFrame:
    """Remove boilerplate lines from ``text``, preserving all rows and columns.

    A line is boilerplate for a host if it appears on more than ``ratio`` of the host's pages and
    on at least ``min_pages`` of them. It is then removed from every page of that host only.
    ``host`` is a column name or an expression, such as ``try_parse_url(url, 'HOST')``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are kept. Pages with identical text count once, so mirrored content is not mistaken
    for boilerplate. Rows with a null host or text are neither counted nor changed.
    ``count_column``, if given, is added or overwritten with the number of lines removed.

    Only line hashes are counted, with partial aggregation before the shuffle, so the input may be
    arbitrarily skewed by host. The text is shuffled at most once.
    """
    keyed = pages.select(
        F.struct("*").alias("row"),
        as_column(host).alias("host"),
        digest("text").alias("page"),
    )
    boilerplate_positions = _find_boilerplate_positions(keyed, ratio, min_pages)
    joined = skew_safe_join(keyed, boilerplate_positions, ["host", "page"], "left")
    joined = joined.withColumn(
        "lines", F.when(F.isnotnull("places"), _split_lines("row.text"))
    )

    content_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "places"
    )
    clean_text = F.array_join(
        F.transform(content_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    text = F.when(F.isnull("places"), F.col("row.text")).otherwise(clean_text)
    row = F.col("row").withField("text", text)
    if count_column:
        row = row.withField(
            count_column, coalesce_zero(F.array_size("places")).cast("long")
        )
    return joined.select(row.alias("row")).select("row.*")


def _find_boilerplate_positions(
    keyed: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return each ``(host, page)`` that has boilerplate, with the line positions in ``places``."""
    valid_pages = keyed.filter("host IS NOT NULL AND row.text IS NOT NULL")
    hashes = F.transform(_split_lines("row.text"), _hash_line).alias("hashes")
    distinct_pages = materialize_narrow(
        valid_pages.select("host", "page", hashes).distinct()
    )

    totals = distinct_pages.groupBy("host").agg(F.count("*").alias("total"))
    frequent_lines = (
        distinct_pages.select(
            "host", F.explode(F.array_distinct("hashes")).alias("line")
        )
        .filter(F.col("line") != _hash_line(F.lit("")))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    boilerplate = skew_safe_join(frequent_lines, totals, "host").filter(
        F.col("pages") / F.col("total") > ratio
    )

    lines = distinct_pages.select(
        "host", "page", F.posexplode("hashes").alias("place", "line")
    )
    matched_lines = skew_safe_join(lines, boilerplate, ["host", "line"], "semi")
    return matched_lines.groupBy("host", "page").agg(
        F.collect_list("place").alias("places")
    )


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))
