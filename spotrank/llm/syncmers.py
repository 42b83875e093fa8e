"""Document fingerprints from closed syncmers.

A run of four words is a closed syncmer if the smallest hash among its three inner word
pairs lies at its first or its last pair.  That depends on the run alone, so two texts pick
the same anchors wherever they agree, whatever stands around.  A fingerprint has all anchors
of a text, each with its place.  Two texts are matched by the hashes of their anchors and the
differences of their places, which finds the passages they share and where those stand.

Scripts without spaces and long unbroken strings count by characters: each character with the
three after it stands for a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrank.llm.rows import NO_ID, numbered, row_key

LONGEST_WORD = 20  # characters; longer strings count by characters
_GAP = 16  # places without a match that end a shared passage
_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1
_HASH = -(1 << _PLACE_BITS)  # the bits of an anchor that hold its hash
_FAR = 1 << 30


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _anchor(value: Column, place: Column | int) -> Column:
    place = F.lit(place) if isinstance(place, int) else F.least(place, F.lit(_PLACE))
    return value.bitwiseAND(F.lit(_HASH)).bitwiseOR(place.cast("long"))


def _words(text: Column) -> Column:
    """A text's words; of unspaced strings, the four characters from each place on."""

    def unspaced(w: Column) -> Column:  # in UTF-8, scripts without spaces take three bytes a character
        return (F.length(w) > LONGEST_WORD) | (F.octet_length(w) > 2 * F.length(w))

    def joined(parts: Column, step: int) -> Column:
        return F.zip_with(parts, F.slice(parts, step + 1, 1 << 30), lambda a, b: F.concat_ws("", a, b))

    def by_character(w: Column) -> Column:
        return _let(F.split(w, ""), lambda c: _let(joined(c, 1), lambda pairs: joined(pairs, 2)))

    def cut(words: Column) -> Column:
        parts = F.flatten(F.transform(words, lambda w: F.when(unspaced(w), by_character(w)).otherwise(F.array(w))))
        return F.when(F.exists(words, unspaced), parts).otherwise(words)

    return _let(F.filter(F.split(text, r"\s+"), lambda w: w != ""), cut)


def anchors(text: Column) -> Column:
    """array<long>: all anchors of a text, in the order of their places.

    A text of less than four words has one anchor for all of it; one without words, or null,
    has none.
    """

    def runs(p: Column) -> Column:
        closed = F.filter(
            F.sequence(F.lit(0), F.size(p) - 4),  # the last entry pairs the last word with none
            lambda i: F.least(F.get(p, i), F.get(p, i + 2)) <= F.get(p, i + 1),
        )
        return F.transform(closed, lambda i: _anchor(F.xxhash64(F.get(p, i), F.get(p, i + 2)), i))

    def of_hashes(h: Column) -> Column:
        pairs = F.zip_with(h, F.slice(h, 2, 1 << 30), lambda a, b: F.xxhash64(a, b))
        return (
            F.when(F.size(h) >= 4, _let(pairs, runs))
            .when(F.size(h) > 0, F.array(_anchor(F.xxhash64(F.array_join(F.transform(h, lambda x: x.cast("string")), " ")), 0)))
            .otherwise(F.array().cast("array<long>"))
        )

    found = _let(F.transform(_words(text), lambda w: F.xxhash64(w)), of_hashes)
    return F.coalesce(found, F.array().cast("array<long>"))


def as_text(anchors: Column) -> Column:
    """A fingerprint as a string: 16 hexadecimal digits for each anchor, the last six its place."""
    return F.array_join(F.transform(anchors, lambda a: F.lower(F.lpad(F.hex(a), 16, "0"))), "")


def matches(a: Column, b: Column) -> Column:
    """array<long>: the anchors that two fingerprints share, as difference of places << 24 | place in ``a``.

    Each anchor is matched once at most; where a hash occurs several times, those nearest to each other
    in place are matched.
    """
    both = F.sort_array(F.concat(  # by hash, then place; the last bit tells the texts apart
        F.transform(a, lambda x: F.shiftleft(x, 1)), F.transform(b, lambda x: F.shiftleft(x, 1).bitwiseOR(F.lit(1).cast("long")))
    ))

    def place(x: Column) -> Column:
        return F.shiftright(x, 1).bitwiseAND(F.lit(_PLACE))

    def gap(x: Column, y: Column) -> Column:
        change = x.bitwiseXOR(y)
        same = (F.shiftright(change, _PLACE_BITS + 1) == 0) & (change.bitwiseAND(F.lit(1)) == 1)
        return F.when(same, place(y) - place(x)).otherwise(F.lit(_FAR).cast("long"))

    def nearest(m: Column, gaps: Column) -> Column:
        def at(i: Column) -> Column:
            return F.coalesce(F.get(gaps, i), F.lit(_FAR).cast("long"))

        def match(i: Column) -> Column:
            x, y = F.get(m, i), F.get(m, i + 1)
            first = x.bitwiseAND(F.lit(1)) == 0
            shift = F.when(first, F.get(gaps, i)).otherwise(-F.get(gaps, i))
            return F.shiftleft(shift, _PLACE_BITS).bitwiseOR(place(F.when(first, x).otherwise(y)))

        places = F.filter(F.transform(gaps, lambda g, i: F.when(g < _FAR, i)), lambda i: i.isNotNull())
        return F.transform(F.filter(places, lambda i: (at(i) < at(i - 1)) & (at(i) <= at(i + 1))), match)

    return _let(both, lambda m: _let(F.zip_with(m, F.slice(m, 2, 1 << 30), gap), lambda gaps: nearest(m, gaps)))


def shared_passages(a: Column, b: Column) -> Column:
    """array<struct<a, b, words>>: where passages that two fingerprints share begin in each, and their length."""

    def passages(m: Column) -> Column:
        def begins(i: Column) -> Column:  # a step to another difference is a large one too
            return (i == 0) | (F.get(m, i) - F.get(m, i - 1) > _GAP)

        def passage(starts: Column, k: Column) -> Column:
            first, last = F.get(m, F.get(starts, k)), F.get(m, F.coalesce(F.get(starts, k + 1), F.size(m)) - 1)
            place = first.bitwiseAND(F.lit(_PLACE))
            return F.struct(place.alias("a"), (place + F.shiftright(first, _PLACE_BITS)).alias("b"), (last - first + 4).alias("words"))

        starts = F.filter(F.transform(m, lambda _, i: i), begins)
        return _let(starts, lambda s: F.transform(s, lambda _, k: passage(s, k)))

    return _let(F.sort_array(matches(a, b)), passages)


def likeness(a: Column, b: Column) -> Column:
    """Share of their anchors that two fingerprints match, from 0 to 1; 1 for two empty ones."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(matches(a, b)) / total)


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of another document.

    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).
    The edited text ends, for a third of its characters, like the next document begins; the
    next is that of the next smaller doc_id, after the last the first.  A null text counts as
    empty.  Rows that repeat id and text are one document and get the same values; documents of
    one id are ordered by a hash of their text, those without id come last.
    """
    texts = documents.select(*row_key(), F.coalesce("text", F.lit("")).alias("text"))
    sizes = texts.select("_d", "_t", F.length("text").alias("n")).groupBy("_d", "_t").agg(F.max("n").alias("n"))
    ranked = numbered(sizes, [F.col("_d").desc(), F.col("_t")], "rank")
    total = ranked.count()
    after = ranked.select(
        F.pmod(F.col("rank") + 1, F.lit(max(total, 1))).alias("rank"), F.col("_d").alias("of_d"), F.col("_t").alias("of_t"), F.floor(F.col("n") / 3).cast("int").alias("taken")
    )
    givers = ranked.select("rank", "_d", "_t").join(after, "rank")
    given = texts.join(givers, ["_d", "_t"]).select(
        F.col("of_d").alias("_d"), F.col("of_t").alias("_t"), "taken", F.col("text").alias("next_text"),
    ).dropDuplicates(["_d", "_t"])
    edited = F.concat(F.expr("left(text, length(text) - taken)"), F.expr("left(next_text, taken)"))
    marks = (
        texts.join(given, ["_d", "_t"])
        .select("_d", F.length("text").cast("long").alias("n_chars"), anchors(F.col("text")).alias("own"), edited.alias("edited"), anchors(F.col("next_text")).alias("next"))
        .withColumn("other", anchors(F.col("edited")))
    )
    return marks.select(
        F.when(F.col("_d") != NO_ID, F.col("_d")).alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
