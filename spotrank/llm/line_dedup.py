"""Removal of passages of several lines that repeat across a corpus.

Texts are cut into chunks of lines by what the lines say, so equal passages give equal chunks
wherever they stand.  A rolling hash over each two neighbouring lines is counted in the whole
corpus.  Two lines are parted if only one document has them in this order, if one of the links
beside theirs is at least twice as frequent (another passage begins or ends there), or if their
hash says so, which keeps long chunks apart.  Chunks of several lines are then compared byte by
byte; each stays where it occurs first and goes everywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrank.llm.rows import row_key
from spotrank.session import cut_lineage

_LONG = 64  # lines of a long repeated passage that form a chunk, on average
_WORDS = r"[\p{L}\p{N}]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _links(text: Column) -> Column:
    """array<long>: a hash of each line and the next."""

    def link(lines: Column) -> Column:
        return F.zip_with(F.slice(lines, 1, F.size(lines) - 1), F.slice(lines, 2, 1 << 30), lambda a, b: F.xxhash64(a, b))

    return _let(_lines(text), link)


def _spans(links: Column) -> Column:
    """array<struct<at, n>>: runs of two or more lines that ``links`` (no, n, cut; by no) hold together."""
    joined = F.filter(
        F.transform(links, lambda x, i: F.struct(x["no"].alias("no"), (
            x["cut"] | _weaker(x, F.get(links, i - 1), -1) | _weaker(x, F.get(links, i + 1), 1)
        ).alias("cut"))), lambda x: ~x["cut"],
    )

    def runs(kept: Column) -> Column:
        firsts = F.filter(kept, lambda x, i: F.coalesce(F.get(kept, i - 1)["no"] != x["no"] - 1, F.lit(True)))
        lasts = F.filter(kept, lambda x, i: F.coalesce(F.get(kept, i + 1)["no"] != x["no"] + 1, F.lit(True)))
        return F.zip_with(firsts, lasts, lambda a, b: F.struct(a["no"].alias("at"), (b["no"] - a["no"] + 2).alias("n")))

    return _let(joined, runs)


def _weaker(link: Column, beside: Column, step: int) -> Column:
    """Whether the link ``step`` lines on is at least twice as frequent."""
    return F.coalesce((beside["no"] == link["no"] + step) & (beside["n"] >= 2 * link["n"]), F.lit(False))


def repeated_chunks(documents: DataFrame) -> DataFrame:
    """(_d, _t, gone): by document, the (at, n) runs of lines that an earlier place has too.

    Places are ordered by doc_id, text hash and line.  A chunk counts if at least two of its lines
    hold a letter or digit, so brackets and blank lines alone stay.
    """
    texts = documents.where(F.col("text").contains("\n")).select(*row_key(), "text")
    found = texts.select("_d", "_t", F.posexplode(_links(F.col("text"))).alias("no", "link"))
    often = found.groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    link = F.struct("no", "n", (F.pmod(F.xxhash64("link"), F.lit(_LONG)) == 0).alias("cut"))
    links = found.join(often, "link").groupBy("_d", "_t").agg(F.array_sort(F.collect_set(link)).alias("links"))
    spans = links.select("_d", "_t", _spans(F.col("links")).alias("spans")).where(F.size("spans") > 0)

    def chunk(lines: Column) -> Column:
        return F.transform("spans", lambda s: F.struct(s["at"].alias("at"), s["n"].alias("n"), F.slice(lines, s["at"] + 1, s["n"]).alias("lines")))

    chunks = texts.join(spans, ["_d", "_t"]).select("_d", "_t", F.inline(_let(_lines(F.col("text")), chunk)))
    chunks = chunks.where(F.size(F.filter("lines", lambda x: x.rlike(_WORDS))) > 1)
    chunks = cut_lineage(chunks.withColumn("lines", F.array_join("lines", "\n")), "line_chunks")
    first = chunks.groupBy("lines").agg(F.min(F.struct("_d", "_t", "at")).alias("p")).select("p.*")
    again = chunks.select("_d", "_t", "at", "n").join(first, ["_d", "_t", "at"], "left_anti")
    return again.groupBy("_d", "_t").agg(F.array_sort(F.collect_set(F.struct("at", "n"))).alias("gone"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages of two or more lines cut out of ``text``, and the
    numbers ``n_lines`` and ``n_removed`` of lines (replacing columns of those names).

    Every row stays: a text whose lines all stand in earlier documents becomes empty, a null
    one stays null with no lines.  Rows that repeat id and text are one document and get the
    same text.  Every removed passage still stands whole where it occurs first.
    """
    kept_columns = [c for c in documents.columns if c not in ("text", "n_lines", "n_removed")]
    left = documents.select(F.struct(*kept_columns).alias("row"), "text", *row_key())
    joined = left.join(repeated_chunks(documents), ["_d", "_t"], "left")

    def kept(lines: Column) -> Column:
        """Runs of lines between the removed ones."""
        ends = F.transform("gone", lambda s: s["at"] + s["n"])
        begins = F.concat(F.transform("gone", lambda s: s["at"]), F.array(F.size(lines)))
        runs = F.zip_with(F.concat(F.array(F.lit(0)), ends), begins, lambda a, b: F.slice(lines, a + 1, b - a))
        return F.array_join(F.flatten(runs), "\n")

    cut = F.when(F.col("gone").isNotNull(), _let(_lines(F.col("text")), kept))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text"))))
    removed = F.aggregate("gone", F.lit(0), lambda total, s: total + s["n"])
    return joined.select(
        "row.*", F.coalesce(cut, "text").alias("text"), n_lines.alias("n_lines"), F.coalesce(removed, F.lit(0)).alias("n_removed")
    )
