"""Enriching facts from a small dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when its stored files are proven small; beyond this it is joined by a
# shuffle (and adaptive execution may still choose a broadcast from the real size at run time).
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def stored_bytes(df: DataFrame) -> int | None:
    """Total size of the files ``df`` reads, from file-system metadata (no Spark job); None when ``df``
    does not read files directly."""
    files = df.inputFiles()
    if not files:
        return None
    from driftguard.sources import fs

    return fs.total_size(df.sparkSession, files)


def _reads_files_only(df: DataFrame) -> bool:
    """Whether a frame only filters and projects the rows of one file source."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.children().apply(0)
    return node.children().size() == 0 and "Relation" in node.nodeName()


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` reads its rows straight from files that total at most ``max_bytes``. Joins, generated rows
    and anything else that can make more rows than the files hold are never assumed small."""
    if not _reads_files_only(df):
        return False
    size = stored_bytes(df)
    return size is not None and size <= max_bytes


def lookup_left_join(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    label: str,
    dim_label: str,
    default: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Adds ``label`` = the dimension's ``dim_label`` for ``df[key]``, or ``default`` when unmatched or NULL.

    The dimension is reduced to one row per key first (the smallest label wins), so a repeated dimension
    key can never multiply fact rows. It is broadcast when its row count is within
    its stored files total at most ``max_broadcast_bytes``; otherwise Spark joins it by shuffle (and
    adaptive execution may still pick a broadcast at run time from the real size).
    """
    small = is_small(dim, max_broadcast_bytes)
    # A proven-small dimension is reduced in one partition (no shuffle stage of its own) and broadcast.
    source = dim.coalesce(1) if small else dim
    slim = (
        source.where(F.col(dim_key).isNotNull())
        .groupBy(F.col(dim_key).alias("__dim_key"))
        .agg(F.min(dim_label).alias("__dim_label"))
    )
    if small:
        slim = F.broadcast(slim)
    joined = df.join(slim, df[key] == slim["__dim_key"], "left")
    return joined.withColumn(label, F.coalesce(F.col("__dim_label"), F.lit(default))).drop(
        "__dim_key", "__dim_label"
    )


def lookup_match_flag(df: DataFrame, dim: DataFrame, key: str, dim_key: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: whether ``df[key]`` equals some ``dim[dim_key]`` (NULL never matches)."""
    small = is_small(dim)
    source = dim.coalesce(1) if small else dim
    keys = source.where(F.col(dim_key).isNotNull()).select(F.col(dim_key).alias("__match_key")).distinct()
    if small:
        keys = F.broadcast(keys)
    joined = df.join(keys, df[key] == keys["__match_key"], "left")
    return joined.withColumn(flag, F.col("__match_key").isNotNull()).drop("__match_key")
