"""Byte-level BPE of whole texts, with the ids that the ``tokenizers`` library gives.

Where a tokenizer file holds plain byte-level BPE, its merges are run by ``tiktoken``,
which is several times faster for the same ids.  Every other file, and every text with
a very long unbroken run, goes to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

# How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_RUN = 1_000  # merging takes tiktoken the square of a run's length


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for the letters from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _merges_in_id_order(spec: dict) -> bool:
    """Whether a token's id also ranks its merge, so that the vocabulary says it all."""
    model, pre = spec["model"], spec.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or spec.get("normalizer") or model.get("ignore_merges") or model.get("dropout"):
        return False
    if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
        return False
    ids = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    return all(a < b for a, b in zip(ids, ids[1:])) and len(ids) + 256 + len(spec["added_tokens"]) >= len(model["vocab"])


@lru_cache(maxsize=4)
def _library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """text -> ids for a tokenizer file, without added special tokens; one a process."""

    def by_library(text: str) -> list[int]:
        return _library(path).encode(text, add_special_tokens=False).ids

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if not _merges_in_id_order(spec):
        return by_library

    import tiktoken

    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    merges = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        if len(text) > _LONG_RUN and _has_long_run(text):
            return by_library(text)
        return merges.encode(text, allowed_special="all")

    return encode


def _has_long_run(text: str) -> bool:
    """Whether a word, or the white space around words, may form one very long piece."""
    words = text.split()
    return max(map(len, words), default=0) > _LONG_RUN or len(text) - sum(map(len, words)) - len(words) > _LONG_RUN
