"""A catalog with one version per ingest batch, stored as the rows that each batch changed.

Version ``k`` of a table holds, per key, the row of the latest batch up to ``k``
that changed it, else the stored row. So every version is complete and can be
read at any time, and storing one costs what its batch changed, not a copy of
the catalog. Batches are committed in groups: those of a group without a marker
don't count and are applied again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas as S
from shelfwise.operators import ingest as I
from shelfwise.operators.common import distinct_barcodes, first_per, known_sources
from shelfwise.sources import files
from shelfwise.sources.tables import read_table, table_path, write_table

KEYS = {"books": ["isbn"], "barcodes": ["isbn", "source_name"], "quarantine": ["id"],
        "quarantine_barcodes": ["quarantine_id", "source_name"]}
BARCODE_TABLES = ("barcodes", "quarantine_barcodes")
MARKER = "_COMMITTED"


class CatalogVersions:
    """The versions in ``state_dir`` on top of the catalog in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.folder = f"{state_dir.rstrip('/')}/versions"

    def _groups(self) -> dict[int, str]:
        """Folders of committed groups by their last batch."""
        names = [n for n in files.list_names(self.spark, self.folder) if n.startswith("batches=")]
        return {int(n.rsplit("-", 1)[1]): f"{self.folder}/{n}" for n in names
                if files.exists(self.spark, f"{self.folder}/{n}/{MARKER}")}

    def last(self) -> int:
        """The latest version; -1 before the first batch."""
        return max(self._groups(), default=-1)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A whole catalog table as it was after batch ``version``, by default the latest."""
        stored = read_table(self.spark, self.tables_dir, name)
        groups = self._groups()
        if not groups:
            return stored
        changes = self.spark.read.parquet(*[table_path(folder, name) for folder in groups.values()])
        if version is not None:
            changes = changes.where(F.col("batch_id") <= version)
        keys = KEYS[name]
        latest = first_per(changes, keys, [F.col("batch_id").desc()])
        kept = stored.join(latest.select(*keys), keys, "left_anti")
        if name in BARCODE_TABLES:
            latest = distinct_barcodes(latest, keys)
        return kept.select(*stored.columns).unionByName(latest.select(*stored.columns))

    def apply(self, listings: DataFrame, first: int, last: int, id_shift: int | None,
              stage: Callable[[DataFrame], DataFrame]) -> None:
        """Write and commit versions ``first`` to ``last`` from the ``listings`` of these batches.

        ``id_shift`` goes to ``upsert_quarantine``, ``stage`` materializes what several tables share.
        """
        sources, quarantine = read_table(self.spark, self.tables_dir, "sources"), self.read("quarantine")
        known = known_sources(listings, sources)
        kept_invalid = stage(I.dedup_first_seen(known.where(~F.col("is_valid"))))
        winners = stage(I.batch_winners(known.where("is_valid"), kept_invalid, quarantine, sources))
        # What a quarantine row keeps from its first batch on, and what each batch replaces.
        rows = I.upsert_quarantine(quarantine, kept_invalid, id_shift).drop("title", "authors", "url")
        held = stage(kept_invalid.select("batch_id", F.col("isbn").alias("invalid_isbn"), "source_name", "title", "authors", "url",
                                         "barcodes").join(rows, ["invalid_isbn", "source_name"]))
        changes = {
            "books": I.book_history(self.read("books"), winners, sources).where("batch_id IS NOT NULL").select(
                "batch_id", *S.BOOK_COLUMNS),
            "barcodes": first_per(winners, ["batch_id", "isbn", "source_name"], [F.col("phase").desc()]).select(
                "batch_id", "isbn", "source_name", "barcodes"),
            "quarantine": held.drop("barcodes"),
            "quarantine_barcodes": held.select("batch_id", F.col("id").alias("quarantine_id"), "source_name", "barcodes"),
        }
        out = f"{self.folder}/batches={first:09d}-{last:09d}"
        for name, rows_changed in changes.items():
            write_table(rows_changed, out, name)
        files.write_text(self.spark, f"{out}/{MARKER}", "")
