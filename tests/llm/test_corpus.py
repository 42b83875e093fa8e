"""Corpus operators against brute force, on small made-up rows that include odd ones."""

import hashlib
import os
import random
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotrank.llm import decontaminate, language, line_dedup, packing, quality, queries, sharding, simhash, substring_dedup, syncmers, tokens
from spotrank.llm.components import components
from spotrank.llm.encoding import load_encoder
from spotrank.llm.suffix_array import repeated_starts
from spotrank.session import cut_lineage

WORDS = ["river", "stone", "über", "naïve", "a", "the", "Cloud", "x1", "中文", "tree.", "<|endoftext|>", "it's"]
# 'link', 'n', 'h', 'part' and 'fp' are names that operators use inside
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, link string, n string, h string, part string, fp string"


def _texts():
    rng = random.Random(5)
    made = ["\n".join(" ".join(rng.choices(WORDS, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 8))) for _ in range(40)]
    odd = [None, "", "   ", "\n\n", "one", "12 34", "  two  spaces \t and others ", "ha " * 3000, made[0], made[0], made[1] + "\n" + made[2]]
    return made + odd


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    out = [(i, t) for i, t in enumerate(texts)]
    return [*out, out[3], (7, "same id, other text"), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, 0, "x", "x", "x", "x", "x") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _library_ids(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_gives_the_librarys_ids_for_any_character(vocabulary):
    ours, theirs = load_encoder(vocabulary), _library_ids(vocabulary)
    chars = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(chars), 400):
        text = "".join(f"a{c}b {c} {c}{c}1{c}\n" for c in chars[i : i + 400])
        assert ours(text) == theirs(text)
    assert ours("a" * 3000 + " " * 3000) == theirs("a" * 3000 + " " * 3000)


def test_token_counts(docs, rows, nothing, vocabulary):
    ids = _library_ids(vocabulary)
    got = Counter(map(tuple, tokens.count_tokens(docs, vocabulary).collect()))
    assert got == Counter((i, len((t or "").encode()), n := len(ids(t or "")), n > 1024) for i, t in rows)
    assert tokens.count_tokens(nothing, vocabulary).count() == 0


def test_packed_pieces_give_back_every_document(docs, rows, nothing, vocabulary):
    ids = _library_ids(vocabulary)
    pieces = packing.pack(docs, vocabulary, length=64).collect()
    place = 0
    found, held = Counter(), b""
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 64 + p.offset == place and len(p.ids) == 4 * p.length
        assert p.start == len(held) // 4
        place, held = place + p.length, held + bytes(p.ids)
        if len(held) == 4 * p.doc_tokens:
            found[p.doc_id, held], held = found[p.doc_id, held] + 1, b""
    assert found == Counter((i, np.array([*ids(t or ""), 1], "<u4").tobytes()) for i, t in rows)
    assert packing.pack(nothing, vocabulary).count() == 0


def test_language_of_held_out_texts(spark, docs, nothing):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi", "ra"], "bb": ["sch", "ung", "ein", "ter"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(9)), lang) for i in range(200) for lang in sounds]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 100"))
    held = language.identify(table.where("doc_id >= 100"), model)
    assert held.where("lang = lang_pred and score between 0.5 and 1").count() == 200
    odd = {r.text: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert odd[None] == odd[""] == odd["12 34"] == ("und", 0.0) and odd["one"][0] in sounds
    assert language.identify(nothing, language.train(nothing)).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.train(nothing)).collect()} == {"und"}


def test_quality_rules_separate_held_out_texts(spark, docs, nothing):
    rng = random.Random(2)
    good = [" ".join(rng.choices("the quick brown fox jumps over a lazy dog and sleeps".split(), k=12)) + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in good]  # made-up shouting
    rows = [(i, t, label) for label, texts in ((1, good), (0, bad)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit(table.where("doc_id < 100"))
    scored = quality.with_statistics(table.where("doc_id >= 100")).select("label", model.score().alias("s"))
    ends = {r.label: (r.low, r.high) for r in scored.groupBy("label").agg(F.min("s").alias("low"), F.max("s").alias("high")).collect()}
    assert ends[0][1] < ends[1][0]  # every good text scores above every bad one
    assert quality.score(docs, model).where("score between 0 and 1").count() == docs.count()
    empty = quality.fit(nothing.withColumn("label", F.lit(1)))
    assert quality.score(nothing, empty).count() == 0


def _simhash(text, n):
    import xxhash

    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_those_of_all_pairs(docs, rows, nothing):
    prints = [_simhash(t, 4) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in set(group)}
    want = Counter((i, f"{p:016x}", smallest[g]) for (i, _), p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    kept = simhash.keep_one_of_each(docs)
    assert kept.count() == len(set(group)) and kept.columns == docs.columns
    assert simhash.near_duplicates(nothing).count() == simhash.keep_one_of_each(nothing).count() == 0


@pytest.mark.parametrize("job", [simhash.keep_one_of_each, simhash.near_duplicates])
def test_no_table_of_near_duplicates_passes_through_the_driver(docs, job, monkeypatch):
    steps = []

    def record(df, name="step"):
        steps.append(df)
        return cut_lineage(df, name)

    for module in (simhash, sys.modules[components.__module__]):
        monkeypatch.setattr(module, "cut_lineage", record)
    steps.append(job(docs))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in steps]
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_crowds_of_close_fingerprints_are_linked_exactly(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(20), rng.randint(0, 5))) for _ in range(400)} | {rng.getrandbits(64) for _ in range(50)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 4 for r in found.collect())
    label = {r.node: r.component for r in components(found).collect()}
    todo, groups = set(signed), 0
    while todo:
        near = [todo.pop()]
        for v in near:
            close = {w for w in todo if ((v ^ w) & (1 << 64) - 1).bit_count() <= 4}
            todo -= close
            near += close
        groups += 1
        assert len({label.get(v, v) for v in near}) == 1
    assert groups == len({label.get(v, v) for v in signed})


def test_repeated_line_chunks_stay_once(spark, docs, nothing):
    lines = [f"line {i}" for i in range(40)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["new", *lines, "end"])), (3, "other\ntext")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(table).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]
    assert got[2].n_removed >= 36 and got[2].text.startswith("new\n") and got[2].text.endswith("\nend")
    out = line_dedup.remove_repeated_lines(docs)
    assert out.count() == docs.count() and set(out.columns) == {*docs.columns, "n_lines", "n_removed"}
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_repeated_passages_of_any_length_go_whole(spark):
    shared = {n: [f"shared {n} {i}" for i in range(n)] for n in range(2, 11)}
    texts = [(d * 100 + n, "\n".join([f"before {d} {n}", *lines, f"after {d} {n}"])) for d in range(3) for n, lines in shared.items()]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    whole = 0
    for r in line_dedup.remove_repeated_lines(table).collect():
        d, n = divmod(r.doc_id, 100)
        whole += d > 0 and (r.text, r.n_removed) == (f"before {d} {n}\nafter {d} {n}", n)
        assert d or (r.text, r.n_removed) == (dict(texts)[r.doc_id], 0)
    assert whole >= 16  # of 18; a passage may be parted by its hashes, next to a line of its own


def test_no_passage_vanishes_from_the_corpus(spark):
    rng = random.Random(11)
    pool = [[f"p{p} {i}" for i in range(rng.randint(1, 6))] for p in range(30)] + [["}", "    }"], ["", ""], ["A", "B"], ["A", "B", "C"], ["B", "C"]]
    texts = [(i, "\n".join(line for _ in range(rng.randint(1, 5)) for line in rng.choice(pool))) for i in range(300)]
    texts += [(300, "x\n    }\n}"), (301, "y\n    }\n}"), (302, "one\n\n\ntwo"), (303, "three\n\n\nfour")]
    table = spark.createDataFrame([*texts, texts[5]], "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(table).collect()}
    kept = [f"\n{r.text}\n" for r in got.values()]
    removed = 0
    for r in line_dedup.repeated_chunks(table).collect():
        lines = dict(texts)[r._d].split("\n")
        for at, n in r.gone:
            removed += n
            passage = "\n".join(lines[at : at + n])
            assert any(f"\n{passage}\n" in text for text in kept) and len(re.findall(r"^.*\w.*$", passage, re.M)) > 1
    assert removed == sum(r.n_removed for r in got.values()) > 200
    assert all(got[i].text == text for i, text in texts[300:])


def _closest_part(passage, text):
    """(edits, end, -start) of the part of ``text`` that needs the fewest edits, ends first and is shortest."""
    row = [(0, -j) for j in range(len(text) + 1)]
    for char in passage:
        new = [(row[0][0] + 1, row[0][1])]
        for j, other in enumerate(text):
            ways = (row[j][0] + (char != other), row[j][1]), (row[j + 1][0] + 1, row[j + 1][1]), (new[j][0] + 1, new[j][1])
            new.append(min(ways))
        row = new
    return min((edits, end, start) for end, (edits, start) in enumerate(row))


def test_leaks_are_those_of_full_alignment(spark, docs, nothing):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(6, 25)))) for i in range(8)]
    index = decontaminate.PassageIndex(items, 0.1)
    for _ in range(80):
        passage = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, len(passage) // 8)):
            passage[rng.randrange(len(passage))] = rng.choice(["", "a", "bc"])
        text = " ".join(rng.choices(words, k=5)) + "  " + "".join(passage).upper() + ", " + words[0]
        plain, places = decontaminate.normalise(text)
        parts = {i: _closest_part(p.tolist(), plain.tolist()) for i, p in index.items}
        budget = {i: int(b) for (i, _), b in zip(index.items, index.budgets)}
        expected = {(i, places[-start], places[end - 1] + 1, e) for i, (e, end, start) in parts.items() if e <= budget[i]}
        assert set(index.leaks(text)) == expected
    benchmark = spark.createDataFrame([*items, (98, None), (99, "short")], "item_id long, text string")
    leaky = spark.createDataFrame([(5, f"before {items[2][1]} after"), (6, "clean"), (7, None)], "doc_id long, text string")
    assert [tuple(r)[:2] for r in decontaminate.find_leaks(leaky, benchmark).collect()] == [(5, 2)]
    assert decontaminate.remove_contaminated(leaky, benchmark).count() == 2
    assert decontaminate.remove_contaminated(docs, benchmark).count() == docs.count()
    assert decontaminate.find_leaks(nothing, benchmark).count() == decontaminate.find_leaks(leaky, benchmark.limit(0)).count() == 0


def test_benchmark_in_many_blocks(spark, monkeypatch):
    rng = random.Random(8)
    items = [(i, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12))) for i in range(40)]
    monkeypatch.setattr(decontaminate, "_BLOCK_CHARS", 700)  # four blocks
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = spark.createDataFrame([*((i, f"so {t}!") for i, t in items[::4]), (99, "clean"), (100, None)], "doc_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_leaks(texts, benchmark).collect())
    assert found == [(i, i, 3, 3 + len(t), 0) for i, t in items[::4]]
    assert sorted(r.doc_id for r in decontaminate.remove_contaminated(texts, benchmark).collect()) == [99, 100]


def test_long_runs_of_one_character_take_bounded_memory():
    import tracemalloc

    item = "Fill in the form: " + "x" * 150 + " and send it to the office"
    index = decontaminate.PassageIndex([(1, item), (2, "y" * 300)], 0.1)
    text = "x" * 2_000_000
    tracemalloc.start()
    try:
        assert index.leaks(text) == []
        assert index.leaks(f"{text} {item}") == [(1, len(text) + 1, len(text) + 1 + len(item), 0)]
        assert tracemalloc.get_traced_memory()[1] < 600 << 20
    finally:
        tracemalloc.stop()
    assert index.leaks("y" * 290) == [(2, 0, 290, 10)]


def test_short_benchmark_items_are_found_as_whole_words():
    index = decontaminate.PassageIndex([(1, "What is 2+2?"), (2, "Who was Ada Lovelace?"), (3, "art of war")], 0.1)
    assert index.leaks("So: what is 2 + 2? Who was Ada Lovelace") == [(1, 4, 17, 0), (2, 19, 39, 0)]
    assert index.leaks("what is 2+22, who was Bda Lovelace, a part of war") == []


def test_suffix_arrays_find_all_repeats():
    rng = random.Random(6)
    for _ in range(200):
        strings = [bytes(rng.choices(b"ab\0\xff", k=rng.choice([0, 1, 9, 60]))) for _ in range(rng.randint(1, 5))]
        length = rng.choice([1, 3, 8, 20])
        times = Counter(s[j : j + length] for s in strings for j in range(len(s) - length + 1))
        want = [[j for j in range(len(s) - length + 1) if times[s[j : j + length]] > 1] for s in strings]
        assert [x.tolist() for x in repeated_starts(strings, length)] == want


@pytest.mark.parametrize("shard", [1_000_000, 500])  # the small one splits most anchors
def test_repeated_strings_are_removed(docs, rows, nothing, monkeypatch, shard):
    monkeypatch.setattr(substring_dedup, "_SHARD", shard)
    data = [(t or "").encode() for _, t in rows]
    times = Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    want = Counter()
    for (doc_id, _), b in zip(rows, data):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if times[b[i : i + 400]] > 1:
                gone[i : i + 400] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(int))).tolist()
        want[doc_id, len(b), tuple(edges), hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()] += 1
    got = substring_dedup.find_repeated_strings(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple(r.removed), r.kept_sha256) for r in got) == want
    assert substring_dedup.find_repeated_strings(nothing).count() == 0


def test_only_passages_of_400_bytes_or_more_are_cut_out(spark, tmp_path):
    """Passages made up for the test stand in three texts each, between letters that differ."""
    rng = random.Random(12)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz  ", k=n))

    texts, want = [letters(rng.randint(0, 3000)) for _ in range(60)], {}
    for doc_id, text in enumerate(texts):
        want[doc_id] = (len(text), 0, 0, hashlib.sha256(text.encode()).hexdigest())
    for size in (399, 400, 2000):
        passage = letters(size)
        for edge in "123":
            before, after = letters(500) + edge, edge + letters(700)
            kept = before + after if size >= 400 else before + passage + after
            gone = size if size >= 400 else 0
            want[len(texts)] = (1202 + size, gone, int(gone > 0), hashlib.sha256(kept.encode()).hexdigest())
            texts.append(before + passage + after)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.remove_repeated_strings(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_fingerprints_follow_edits(spark, docs, nothing):
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(90)) for _ in range(6)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in syncmers.compare_with_edits(table).collect():
        own, following = texts[r.doc_id], texts[r.doc_id - 1]
        third = len(own) // 3
        edited = own[: len(own) - third] + following[:third]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(own)
        assert 0.5 < r.near_edited < 0.85 and r.near_next < 0.05
    out = syncmers.compare_with_edits(docs).select("n_chars", "fingerprint", "near_edited", "near_next")
    assert out.count() == docs.count() and out.where("near_edited not between 0 and 1 or near_next not between 0 and 1").count() == 0
    assert syncmers.compare_with_edits(nothing).count() == 0


def test_passages_of_long_texts_are_found_and_located(spark):
    rng = random.Random(8)
    a, b = ([f"{name}{rng.randrange(10**6)}" for _ in range(5000)] for name in "ab")
    b[3000:3040] = a[1000:1040]
    changed = [*a[:2500], "changed", *a[2501:]]
    marks = [syncmers.anchors(F.col(c)) for c in "abc"]
    r = spark.createDataFrame([(" ".join(a), " ".join(b), " ".join(changed))], "a string, b string, c string").select(
        syncmers.shared_passages(marks[0], marks[1]).alias("shared"), syncmers.likeness(marks[0], marks[2]).alias("near"),
        (syncmers.as_text(marks[0]) != syncmers.as_text(marks[2])).alias("differs"), syncmers.shared_passages(marks[0], F.array().cast("array<long>")).alias("none"),
    ).first()
    [passage] = r.shared
    assert 1000 <= passage.a <= 1003 and passage.b - passage.a == 2000 and 34 <= passage.words <= 40
    assert 0.99 < r.near < 1 and r.differs and r.none == []


def test_unspaced_texts_are_compared_by_characters(spark):
    rng = random.Random(9)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300)), "".join(rng.choices("abcdefghijklmnop0123456789", k=300))]  # made up
    rows = [(t, t[:150] + "x" + t[151:], t[::-1]) for t in texts]
    marks = [syncmers.anchors(F.col(c)) for c in "abc"]
    table = spark.createDataFrame(rows, "a string, b string, c string")
    for near, far in table.select(syncmers.likeness(marks[0], marks[1]), syncmers.likeness(marks[0], marks[2])).collect():
        assert 0.9 < near < 1 and far < 0.1


def test_shards_are_even_and_keep_equal_texts_together(docs, nothing, spark):
    rows = [(i, "hot" if i % 3 == 0 else f"pair {i // 2}") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for source, n in ((table, 600), (docs, docs.count())):
        placed = sharding.balance(source, F.xxhash64("text"), shards=16, carry=("text",)).collect()
        sizes = Counter(r.shard for r in placed)
        assert len(placed) == n and max(sizes.values()) - min(sizes.get(s, 0) for s in range(16)) <= 1
        assert {(r.shard, r.slot) for r in placed} == {(s, k) for s in sizes for k in range(sizes[s])}
    placed = sharding.balance(table, F.xxhash64("text"), shards=16, carry=("text",)).toPandas()
    spread = placed.groupby("text").shard.nunique()
    assert spread["hot"] <= 12 and (spread.drop("hot") > 1).mean() < 0.15
    several = placed.groupby("text").shard.agg(["size", "nunique"]).drop("hot").query("size > 1")
    assert len(several) == 100 and (several["nunique"] == 1).all()
    assert sharding.balance(nothing, F.col("link")).count() == 0


def test_groups_without_single_rows_between_them_are_hardly_split(spark):
    rows = [(i, f"group {i // 3}") for i in range(1600)]  # 100 rows a shard: 33 groups and a place left over
    table = spark.createDataFrame(rows, "doc_id long, text string")
    placed = sharding.balance(table, F.xxhash64("text"), shards=16, carry=("text",)).toPandas()
    assert (placed.groupby("shard").size() == 100).all() and (placed.groupby("text").shard.nunique() > 1).sum() <= 16


def test_checksums_of_pieces_are_those_of_their_ids(spark, data_root):
    base = f"{data_root}/sf0.001"
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in queries.pack_documents(spark, base).collect()}
    pieces = packing.pack(queries.read_table(spark, base, "documents")).collect()
    assert sums == {(p.doc_id, p.start): zlib.crc32(bytes(p.ids)) for p in pieces}


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_root):
    import corpus_pipeline

    base = f"{data_root}/sf0.001"
    docs = corpus_pipeline.read_table(spark, base, "documents")
    counts, columns = [docs.count()], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, base))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() == counts[-1]
