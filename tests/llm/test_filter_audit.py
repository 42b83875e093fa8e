"""The filter audit against running every order of the filters one after another."""

import random
import re
from itertools import permutations

import pytest

from spotrank.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, mask string, n string, part string"


def _failed(text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text), "E": not first,
    }.items() if fails)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = ["stone", "River", "ünder", "a&b", "中文", "it", *(f"word{i}" for i in range(400))]
    texts = [" \t\n".join(rng.choices(words[rng.choice([0, 6]) :][: rng.choice([20, 400])], k=rng.choice([5, 250]))) for _ in range(60)]
    texts += [None, "", "   ", "LOUD " * 400, "word " * 700_000, *texts[:20], texts[0]]
    made = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    return [*made, made[5], (7, "same id, other text", "en"), (None, texts[3], "en"), (None, None, None)]


def test_every_order_gives_the_counts_of_running_it(spark, rows):
    table = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(5)
    labels = [(i, i % 2, i % 3 == 0 and 1 or 0) for i in range(0, 80, 2)] + [(4, None, 1), (4, 0, None), (None, 1, 1)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = ({i for i, *m in labels if m[k] == 1 and i is not None} for k in (0, 1))

    def rank(doc_id):
        return -1 if doc_id is None else doc_id

    first = {}
    for i, t, _ in rows:
        first[t or ""] = min(first.get(t or "", 10**9), rank(i))
    docs = [(i, lang or "", _failed(t or "", rank(i) == first[t or ""])) for i, t, lang in rows]
    want, share = {}, {}
    for part in {d[1] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[1] == part]
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                failing = [d for d in docs if d[1] == part and name in d[2]]
                share[part, name] = share.get((part, name), 0) + len(removed)
                want[part, "".join(order), step] = (
                    len(left), len(removed), len(failing) - len(removed), sum(d[2] == name for d in failing),
                    sum(d[0] in good for d in removed), sum(d[0] in toxic for d in removed),
                )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(table, marks).collect()}
    assert got == {k: (*v, share[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_only_possible_repeats_pass_the_sketch(spark):
    hashes = spark.range(20_000).selectExpr("id as _d", "xxhash64(if(id % 10 = 0, id % 100, id)) as _t")
    buckets = 1 + 20_000 * filter_audit._CELLS_PER_TEXT // filter_audit._BUCKET
    passed = filter_audit._maybe_repeated(hashes, filter_audit._crowded_cells(hashes, buckets), buckets)
    assert passed.where("_d % 10 = 0").count() == 2_000  # no repeat is cleared
    assert passed.count() < 4_000
