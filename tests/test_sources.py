"""CSV and zip loaders on odd rows the tests write themselves."""

import csv
import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T
from spotrank.sources.pages import read_pages_json
from spotrank.sources.zipped import read_zipped_csv

UTC = dt.timezone.utc
# Review rows made up for the test: quotes, commas, line breaks, emoji, empty vs null.
REVIEWS = [
    ["r1", "u1", "b1", "5", "2020-01-01T10:00:00.123456+00:00", 'said "hi", then\nleft 😀', "0"],
    ["r2", None, "b1", None, "2021-05-06T07:08:09+02:00", "", None],
    ["r3", "u3", "b2", "-1", "2022-01-01T00:00:00+00:00", None, "3"],
    ["r3", "u3", "b2", "-1", "2022-01-01T00:00:00+00:00", None, "3"],
    ["review_id", "u4", "b3", "4", "2023-03-03T03:03:03+00:00", "  padded\t", "1"],
]
EXPECTED = [
    ("r1", "u1", "b1", 5, dt.datetime(2020, 1, 1, 10, 0, 0, 123456), 'said "hi", then\nleft 😀', 0),
    ("r2", None, "b1", None, dt.datetime(2021, 5, 6, 5, 8, 9), "", None),
    ("r3", "u3", "b2", -1, dt.datetime(2022, 1, 1), None, 3),
    ("r3", "u3", "b2", -1, dt.datetime(2022, 1, 1), None, 3),
    ("review_id", "u4", "b3", 4, dt.datetime(2023, 3, 3, 3, 3, 3), "  padded\t", 1),
]


def _csv(names, rows) -> bytes:
    buf = io.StringIO(newline="")
    buf.write(",".join(names) + "\n")
    csv.writer(buf, quoting=csv.QUOTE_NOTNULL, lineterminator="\n").writerows(rows)
    return buf.getvalue().encode("utf-8")


def test_missing_page_folder_reads_as_empty(spark, scratch):
    assert read_pages_json(spark, os.path.join(scratch, "absent")).count() == 0


def test_one_archive_is_read_by_many_tasks(spark, scratch):
    os.makedirs(f"{scratch}/zips")
    with zipfile.ZipFile(f"{scratch}/zips/a.zip", "w", zipfile.ZIP_DEFLATED) as z:
        for i in range(40):
            z.writestr("same name.csv" if i < 2 else f"{i}.csv", f"user_id,business_id\nu{i},b\n")
    got = read_zipped_csv(spark, f"{scratch}/zips", T.StructType.fromDDL("user_id string, business_id string"))
    read = got.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.user_id for r in read) == sorted(f"u{i}" for i in range(40)) and len({r.task for r in read}) > 15
