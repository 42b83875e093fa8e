"""Token counts of documents.

Two tiers, both on the map side: a broadcast table holds the token counts of the most
frequent words, and each worker remembers the counts of the words it had to encode.  No
word is ever shuffled with its documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spotrank.llm.encoding import load_encoder
from spotrank.llm.rows import bounded_sample

_BEFORE_WORDS = re.compile(r" (?=\S)").split
_LONGEST = 64


class _Irregular(Exception):
    """A piece that ``str.split`` cut inside a run of white space."""


class WordCounts(dict):
    """word -> number of tokens of the word with a space before it.

    A space before a visible character always starts a new pre-token, so a text may be cut
    there and each piece encoded alone.  Holds the frequent words' counts from the start
    and at most ``limit`` words; only words that it lacks are encoded.
    """

    def __init__(self, tokenizer_file: str, frequent: dict[str, int], limit: int = 500_000):
        super().__init__(frequent)
        self.encode, self.frequent, self.limit = load_encoder(tokenizer_file), frequent, limit

    def __missing__(self, word: str) -> int:
        if not word or word[0].isspace():
            raise _Irregular
        n = len(self.encode(" " + word))
        if len(word) <= _LONGEST:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n

    def tokens_of(self, text: str) -> int:
        try:
            first, *rest = text.split(" ")
            return len(self.encode(first)) + sum(map(self.__getitem__, rest))
        except _Irregular:
            first, *rest = _BEFORE_WORDS(text)
            return len(self.encode(first)) + sum(map(self.__getitem__, rest))


_counts: dict[str, WordCounts] = {}  # by tokenizer file; a worker keeps them from task to task


def frequent_words(documents: DataFrame, tokenizer_file: str, words: int = 30_000, sample: int = 4_000) -> dict[str, int]:
    """Token counts of the most frequent space-separated words in about ``sample`` documents.

    At most ``words`` entries of up to 64 characters.  They only save encoding work; counts
    don't depend on them.
    """
    rows = bounded_sample(documents.select("text"), "text", sample)
    top = (
        rows.select(F.explode(F.split("text", " ")).alias("w"))
        .where(F.length("w").between(1, _LONGEST) & ~F.col("w").rlike(r"^\s"))
        .groupBy("w").count().orderBy(F.desc("count"), "w").limit(words)
    )
    found = [r.w for r in top.select("w").collect()]
    encode = load_encoder(tokenizer_file)
    return {w: len(encode(" " + w)) for w in found if not w[0].isspace()}


def count_tokens(documents: DataFrame, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): the tokens of each whole text.

    Counts equal those of the ``tokenizers`` library without added special tokens; special
    strings inside a text count as that library reads them.  A null text counts as empty
    (no bytes, no tokens), repeated rows are counted each, and other columns are ignored.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = documents.sparkSession.sparkContext.broadcast(frequent_words(documents, tokenizer_file))

    @pandas_udf("long")
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _counts.get(tokenizer_file) or _counts.setdefault(tokenizer_file, WordCounts(tokenizer_file, known.value))
        for batch in texts:
            yield pd.Series([counts.tokens_of(t) if t else 0 for t in batch], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
