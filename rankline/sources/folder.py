"""Reading raw CSV/TSV edition files from a folder.

Files are read whole with the ``binaryFile`` source (names matched by suffix,
ignoring case; hidden files and subfolders are skipped) and decoded as UTF-8
text, then parsed and bound exactly like inbox deliveries.  A folder without
any edition file is an error, and so are edition files that start with ``_``,
which Spark's readers pass over.  The folders of many list series are read
together, so the plan doesn't grow with their number.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.functions.text import edition_key
from rankline.sources.inbox import bind_records, parsed_deliveries
from rankline.sources.roles import ROLES

SUFFIX_GLOB = "*.{[cC][sS][vV],[tT][sS][vV]}"


def _checked_folder(spark: SparkSession, folder: str) -> str:
    """The full address of ``folder``, which must hold edition files, all of them readable."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in store.listStatus(path) if f.isFile()]
    names = [n for n in names if n.lower().endswith((".csv", ".tsv"))]
    unread = sorted(n for n in names if n.startswith("_"))
    if unread:
        raise ValueError(f"Spark skips files whose names start with '_'; rename these to load them: {', '.join(unread)}")
    if all(n.startswith(".") for n in names):
        raise FileNotFoundError(f"no .csv or .tsv edition files in {folder}")
    return store.makeQualified(path).toString()


def read_edition_texts(spark: SparkSession, folders: Mapping[str, str | None]) -> DataFrame:
    """(path, list_name, file_name, content) of every .csv and .tsv file directly in ``folders``, which name their list."""
    lists = {_checked_folder(spark, folder): name for folder, name in folders.items()}
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", SUFFIX_GLOB)
           .option("recursiveFileLookup", "false").load(list(lists)))
    names = F.create_map(*[F.lit(x).cast("string") for pair in lists.items() for x in pair])
    return raw.select("path", names[F.regexp_extract("path", r"^(.*)/[^/]+$", 1)].alias("list_name"),
                      F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                      F.decode("content", "UTF-8").alias("content"))


def scan_editions(spark: SparkSession, folder: str | Mapping[str, str | None], list_name: str | None = None) -> DataFrame:
    """Entry rows of every edition file in ``folder``: file name, edition, record_no and roles.

    ``list_name`` tags all files with one list series; otherwise the series is
    left null.  To scan several series at once, map the folder of each to its name.
    """
    texts = read_edition_texts(spark, {folder: list_name} if isinstance(folder, str) else folder)
    deliveries = texts.select(F.xxhash64("path").alias("delivery_id"), "list_name", "file_name",
                              F.current_timestamp().alias("delivered_at"), "content")
    rows = bind_records(parsed_deliveries(deliveries))
    return rows.select("file_name", "list_name", edition_key("file_name").alias("edition"), "record_no", *ROLES)
