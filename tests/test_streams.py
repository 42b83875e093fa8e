"""Streams stopped and restarted from their checkpoints give the batch results."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from spotrank import tables
from spotrank.streaming import batches
from spotrank.streaming.batches import run_to_end


def _split_table(src: str, folder: str, name: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files in table order, so a stream sees several batches."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def _staged(base, scratch, table, parts):
    src = os.path.join(base, f"{table}.parquet")
    stage = os.path.join(scratch, "all")
    os.makedirs(stage)
    paths = _split_table(src, stage, table, parts)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    return paths, live


def _arrive(paths, live):
    for p in paths:
        os.link(p, os.path.join(live, os.path.basename(p)))


def test_streams_read_a_table_stored_as_a_folder(spark, base, scratch):
    from spotrank.plans import streams

    tables.rating_posts(spark, base).repartition(3).write.parquet(f"{scratch}/rating_posts.parquet")
    tables.location_fixes(spark, base).repartition(2).write.parquet(f"{scratch}/location_fixes.parquet")
    tables.catalog(spark, base).repartition(2).write.parquet(f"{scratch}/business_catalog.parquet")
    for job in (streams.ingest_rating_posts_stream, streams.stream_business_rating_totals,
                streams.stream_hourly_rating_volume, streams.stream_latest_user_locations):
        got, want = job(spark, scratch).collect(), job(spark, base).collect()
        assert len(want) > 0 and sorted(map(str, got)) == sorted(map(str, want))


@pytest.mark.parametrize("job", ["refresh_recommendations_stream", "stream_business_rating_totals", "stream_hourly_rating_volume", "ingest_rating_posts_stream", "stream_latest_user_locations", "stream_answer_search_forms"])
def test_a_backlog_of_small_files_is_one_batch(spark, base, scratch, monkeypatch, job):
    from spotrank.plans import streams

    for name in tables.TABLES:
        rows = tables.read_table(spark, base, name)
        rows.limit(600).repartition(6).write.parquet(f"{scratch}/{name}.parquet")
    ended = []
    monkeypatch.setattr(streams, "run_to_end", lambda query: (run_to_end(query), ended.append(query)))
    getattr(streams, job)(spark, scratch)
    assert [p["numInputRows"] > 0 for p in ended[0].recentProgress].count(True) == 1


def test_readers_open_a_snapshot_and_the_batches_after_it(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 4)
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    root, kept = f"{scratch}/all", f"{scratch}/newest"

    def step(n, folder, keep=lambda rows: rows):
        batches.compact(spark, folder, schema, n, keep)
        batches.write_batch(spark.createDataFrame([(n % 3, n), (n % 3, -n)], schema), folder, n)

    for n in range(11):
        step(n, root)
        step(n, kept, batches.newest_of_each("k"))
        if n in (4, 9):  # the batch is replayed after a crash
            step(n, root)
            step(n, kept, batches.newest_of_each("k"))
    assert batches.stored_parts(spark, root) == (7, [8, 9, 10])
    everything = sorted((n % 3, v, n) for n in range(11) for v in (n, -n))
    assert sorted(map(tuple, batches.read_batches(spark, root, schema).collect())) == everything
    newest = sorted((n % 3, v) for n in (8, 9, 10) for v in (n, -n))
    for folder in (root, kept):
        assert sorted(map(tuple, batches.latest_rows(spark, folder, schema, "k").collect())) == newest
    assert batches.read_batches(spark, kept, schema).count() == 12  # the newest of three keys, and three batches

    os.remove(f"{root}/_snapshots/upto=7/_SUCCESS")  # as if the job had died while it wrote the snapshot
    assert batches.stored_parts(spark, root) == (3, list(range(4, 11)))
    assert sorted(map(tuple, batches.read_batches(spark, root, schema).collect())) == everything


def test_only_the_wanted_locations_are_read(spark):
    from spotrank.plans.storage import LOCATION_PARTITION, rows_of, store_by_location

    rows = [(f"City {i % 9}", "IL" if i % 2 else "il", i) for i in range(180)]
    stored = store_by_location(spark.createDataFrame(rows, "city string, state string, n int"), spark, "by_location")
    wanted = spark.createDataFrame([("City 3", "IL"), ("City 4", "il"), ("Nowhere", "ZZ")], "city string, state string")
    found = rows_of(stored, wanted)
    assert sorted(map(tuple, found.collect())) == sorted(r for r in rows if r[:2] in {("City 3", "IL"), ("City 4", "il")})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert f"PartitionFilters: [{LOCATION_PARTITION}" in plan
    assert rows_of(stored, wanted.limit(0)).count() == 0
