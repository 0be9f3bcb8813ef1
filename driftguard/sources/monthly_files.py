"""Monthly trip source files: the manifest of a run, per-file reads with each file's own schema, and the
mapping of source columns onto the landed layout.

Files are named ``{kind}_tripdata_{YYYY-MM}.parquet``. Two stores are supported: a folder holding the files
(:class:`FolderFiles`) and a table whose ``source_file`` column names the file each record came in
(:class:`TableFiles`), e.g. an archive of several files.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftguard.functions.timefns import run_months
from driftguard.schema import LANDED_COLUMNS, type_name
from driftguard.sources import fs

log = logging.getLogger(__name__)

LANDED_TYPES = dict(LANDED_COLUMNS)
# Trip timestamps carry a kind prefix in the source files: tpep_ (yellow) or lpep_ (green).
_TIMESTAMP_PREFIX = re.compile(r"^[a-z]pep_(pickup_datetime|dropoff_datetime)$")
_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


@dataclass(frozen=True)
class SourceFile:
    kind: str
    month: str  # YYYY-MM

    @property
    def name(self) -> str:
        return f"{self.kind}_tripdata_{self.month}.parquet"


def manifest(kinds: Sequence[str], start, end) -> list[SourceFile]:
    """Files of a run: for each month from ``start``'s month while before ``end``, one file per kind."""
    return [SourceFile(kind, m.strftime("%Y-%m")) for kind in kinds for m in run_months(start, end)]


def snake_case(name: str) -> str:
    """``PULocationID`` -> ``pu_location_id``, ``VendorID`` -> ``vendor_id``; snake names stay as they are."""
    return _CAMEL_BOUNDARY.sub("_", name).lower()


def landed_name(source_column: str) -> str | None:
    """The landed column a source column maps to, or None when the landed table has no counterpart."""
    match = _TIMESTAMP_PREFIX.match(source_column)
    name = match.group(1) if match else snake_case(source_column)
    return name if name in LANDED_TYPES and name not in ("taxi_type", "extracted_at") else None


def to_landed(raw: DataFrame, kind: str, run_time) -> DataFrame:
    """Harmonize one file's records: rename to landed names, cast to landed types, NULL for columns the
    kind lacks, tag ``taxi_type`` and ``extracted_at``; columns without a landed counterpart are dropped."""
    mapped: dict[str, str] = {}
    for column in raw.columns:
        target = landed_name(column)
        if target is not None:
            if target in mapped:
                raise ValueError(f"columns {mapped[target]} and {column} both map to {target}")
            mapped[target] = column
    cols = []
    for name, dtype in LANDED_COLUMNS:
        if name == "taxi_type":
            cols.append(F.lit(kind).alias(name))
        elif name == "extracted_at":
            cols.append(F.lit(run_time).cast("timestamp_ntz").alias(name))
        elif name in mapped:
            cols.append(F.col(f"`{mapped[name]}`").cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)


def schema_inventory(source: str, schema: T.StructType) -> list[tuple]:
    """Rows ``(source, ordinal, source_column, source_type, target_column, target_type)`` for a schema."""
    rows = []
    for i, field in enumerate(schema.fields, start=1):
        target = landed_name(field.name)
        rows.append(
            (source, i, field.name, type_name(field.dataType), target, LANDED_TYPES[target] if target else None)
        )
    return rows


class TableFiles:
    """Monthly files kept in one table per kind, with ``source_file`` naming each record's file."""

    def __init__(self, by_kind: dict[str, DataFrame], file_column: str = "source_file"):
        self.by_kind = by_kind
        self.file_column = file_column

    def record_counts(self, files: Sequence[SourceFile]) -> dict[str, int]:
        """Records per requested file that exists (one small row per file reaches the driver)."""
        counts: dict[str, int] = {}
        for kind in sorted({f.kind for f in files}):
            if kind not in self.by_kind:
                continue
            names = [f.name for f in files if f.kind == kind]
            rows = (
                self.by_kind[kind]
                .where(F.col(self.file_column).isin(names))
                .groupBy(self.file_column)
                .count()
                .collect()
            )
            counts.update({r[0]: int(r[1]) for r in rows})
        return counts

    def read(self, source_file: SourceFile) -> DataFrame:
        df = self.by_kind[source_file.kind]
        return df.where(F.col(self.file_column) == source_file.name).drop(self.file_column)

    def read_many(self, kind: str, files: Sequence[SourceFile]) -> DataFrame:
        """Records of several files of one kind in one scan (they share the kind's schema)."""
        df = self.by_kind[kind]
        return df.where(F.col(self.file_column).isin([f.name for f in files])).drop(self.file_column)

    def schema(self, kind: str) -> T.StructType:
        return self.by_kind[kind].schema

    def landed_batch(self, kind: str, files: Sequence[SourceFile], run_time) -> DataFrame:
        """Records of ``files`` (all of one kind, one schema) harmonized to the landed layout, in one scan."""
        return to_landed(self.read_many(kind, files), kind, run_time)


class FolderFiles:
    """Monthly files stored as ``{folder}/{kind}_tripdata_{YYYY-MM}.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, source_file: SourceFile) -> str:
        return f"{self.folder}/{source_file.name}"

    def record_counts(self, files: Sequence[SourceFile]) -> dict[str, int]:
        """Records per file that exists and holds readable records, from ONE job that reads only file
        metadata (no data columns), so files of different schemas are counted together. A corrupt file
        is skipped by the reader and, like an empty one, counts as not loaded."""
        present = {self.path(f): f for f in files if fs.exists(self.spark, self.path(f))}
        if not present:
            return {}
        try:
            rows = (
                self.spark.read.option("ignoreCorruptFiles", "true")
                .parquet(*present)
                .select(F.col("_metadata.file_path").alias("file"))
                .groupBy("file")
                .count()
                .collect()
            )
        except Exception as exc:
            log.warning("no requested source file could be read (%s)", type(exc).__name__)
            return {}
        counts: dict[str, int] = {}
        for file_path, n in rows:
            # A monthly file is a Parquet file or a folder of part files; its name appears in the path.
            for f in present.values():
                if file_path.endswith(f"/{f.name}") or f"/{f.name}/" in file_path:
                    counts[f.name] = counts.get(f.name, 0) + int(n)
        for f in present.values():
            if f.name not in counts:
                log.warning("source file %s holds no readable records; skipped", f.name)
        return counts

    def read(self, source_file: SourceFile) -> DataFrame:
        return self.spark.read.parquet(self.path(source_file))

    def read_many(self, kind: str, files: Sequence[SourceFile]) -> DataFrame:
        """Files of one kind; each is read with its own schema and they are unioned by name, widening
        types (e.g. a code stored as bigint in one month and double in another)."""
        out = None
        for f in files:
            df = self.read(f)
            out = df if out is None else out.unionByName(df, allowMissingColumns=True)
        return out

    def schema(self, kind: str) -> T.StructType:
        raise NotImplementedError("folder schemas are per file")

    def landed_batch(self, kind: str, files: Sequence[SourceFile], run_time) -> DataFrame:
        """Each file harmonized with its own schema first, then the landed-layout frames are unioned."""
        out = None
        for f in files:
            df = to_landed(self.read(f), kind, run_time)
            out = df if out is None else out.unionByName(df)
        return out
