"""The search page store as UTF-8 JSON files: one record per key, holding the page."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrank.schemas import STORED_PAGE_FILE


def write_pages_json(pages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write (search_key, page struct) rows as JSON lines; null members are kept."""
    pages.select("search_key", "page").write.mode(mode).option("ignoreNullFields", "false").option(
        "encoding", "UTF-8"
    ).json(path)


def read_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a page folder under the fixed schema; a folder that does not exist gives no rows."""
    try:
        return spark.read.schema(STORED_PAGE_FILE).option("encoding", "UTF-8").json(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
            return spark.createDataFrame([], STORED_PAGE_FILE)
        raise


def page_summary(pages: DataFrame) -> DataFrame:
    """(search_key, n_businesses, business_ids) of page rows."""
    items = F.coalesce(F.col("page.businesses"), F.array())
    return pages.select(
        "search_key",
        F.size(items).cast("int").alias("n_businesses"),
        F.transform(items, lambda b: b["id"]).alias("business_ids"),
    )
