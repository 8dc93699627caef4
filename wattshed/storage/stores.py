"""Per-job storage folders that persist across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.storage import files
from wattshed.storage.commit_log import CommitLog, Entry
from wattshed.storage.tables import MergeTable
from wattshed.workspace import new_scratch_path

STORE_MARKER_FILE = "_STORE"
ROWS_PER_BUCKET = 2_000_000
# Number of batches between bucket count checks. The first batch of a run is always checked.
USES_PER_CHECK = 16


def open_store(
    spark: SparkSession, store_dir: str | None, purpose: str, **settings: object
) -> str:
    """Return the folder for a job's persistent tables, or a new scratch folder if ``store_dir`` is not set.

    The first run writes a marker file with the store's purpose and table settings. A folder with any other
    contents is rejected, so a job never overwrites unrelated files or mixes incompatible settings.
    """
    folder = store_dir or new_scratch_path(spark, purpose)
    marker_path = f"{folder}/{STORE_MARKER_FILE}"
    expected_marker = " ".join(
        [purpose, *(f"{name}={value}" for name, value in sorted(settings.items()))]
    )
    existing_marker = files.read_text(spark, marker_path)
    if existing_marker is None and not files.is_missing_or_empty(spark, folder):
        raise ValueError(f"{folder} is neither empty nor a store")
    if existing_marker and existing_marker != expected_marker:
        raise ValueError(
            f"{folder} is a store of '{existing_marker}', not of '{expected_marker}'"
        )
    if not existing_marker:
        files.write_text(spark, marker_path, expected_marker)
    return folder


class HashBuckets:
    """Hash bucketing on ``key`` for the last partition column of a set of tables. The store persists the bucket count.

    The initial count is one per ``ROWS_PER_BUCKET`` rows in the first batch, and at least ``count``. The tables are
    rebucketed when a later run requests more buckets, or when a batch plus the existing rows in its partitions needs
    over twice as many. Automatic growth more than doubles the count, so each row is rewritten about twice in total.

    If ``identity`` is set, rows sharing those columns are stored as one, so sizing uses an approximate distinct count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        tables: Sequence[MergeTable],
        count: int,
        identity: Sequence[str] = (),
    ) -> None:
        self._log = CommitLog(spark, f"{folder}/buckets")
        self._key = key
        self._tables = tables
        self._asked = count
        # Legacy stores that predate the commit log keep a fixed bucket count in a file.
        self._unlogged = {
            "count": int(files.read_text(spark, f"{folder}/_BUCKETS") or 0),
            "is_dealt": True,
        }
        self._identity, self._uses = identity, 0

    def added_to(self, df: DataFrame, *within: str) -> DataFrame:
        """Add ``bucket`` to a batch, rebucketing first if needed. ``within`` lists the parent partition columns."""
        state = self._state()
        if not state["is_dealt"]:
            self._deal(state["count"])
        if self._uses % USES_PER_CHECK == 0:
            if (
                required_count := max(
                    self._asked, self._needed(df, within, state["count"])
                )
            ) > state["count"]:
                self._deal(required_count)
        self._uses += 1
        return self.of(df)

    def of(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column holding the key's hash modulo the current bucket count."""
        return df.withColumn(
            "bucket",
            F.pmod(F.xxhash64(self._key), F.lit(self._state()["count"])).cast("int"),
        )

    def _state(self) -> Entry:
        return self._log.entry(self._log.version()) or self._unlogged

    def _needed(self, df: DataFrame, within: Sequence[str], count: int) -> int:
        """Return the target bucket count.

        Sizing counts rows across buckets rather than in the largest one, since more buckets cannot fix hot-key skew.
        """
        if count:
            columns = [*within, *self._identity]
            df = df.select(*columns).union(
                self._tables[0].read_around(self.of(df)).select(*columns)
            )
        row_count = (
            F.approx_count_distinct(F.xxhash64(*self._identity))
            if self._identity
            else F.count("*")
        )
        max_rows = (
            df.groupBy(*within)
            .agg(row_count.alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )
        required_count = (max_rows or 0) // ROWS_PER_BUCKET + 1
        return required_count if required_count > 2 * count else count

    def _deal(self, count: int) -> None:
        """Rebucket the tables. The count is logged first, so an interrupted rewrite is retried before their next use."""
        if existing_tables := [table for table in self._tables if table.exists()]:
            self._log.commit(
                {"count": count, "is_dealt": False}, after=self._log.version()
            )
        for table in existing_tables:
            table.rewrite(self.of)
        self._log.commit({"count": count, "is_dealt": True}, after=self._log.version())
