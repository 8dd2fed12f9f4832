"""A key-value table kept as an update log that is folded into snapshots.

Streams append to the log; each entry says what a batch left under a key. A fold
puts the entries up to a batch into a new snapshot, which has one row for each key
that exists. Readers see the snapshot and the entries that are not folded yet as
one current table.

Layout of a table folder:

* ``log/<name>``        entries as they landed;
* ``snapshot/<name>``   contents after a fold, ``rest/<name>`` entries it left for later;
* ``manifest/<n>``      which of these count. The highest number holds.

A fold writes its manifest last. If it stops before that, nothing has changed and
the next one starts anew. Entries of batches that are already folded are ignored,
so a batch that is written again changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.files import list_names, read_text_file, remove_own_output, write_text_file

ENTRIES = "entry_id bigint, batch_id bigint, store_id string, key bigint, value bigint, removed boolean"
CONTENTS = "store_id string, key bigint, value bigint, batch_id bigint"
EMPTY = {"snapshot": None, "rest": None, "folded": [], "through": None}


class ChangeTable:
    """The table in ``folder``. Several writers may land entries; one at a time may fold."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.own: set[str] = set()  # folders that this object has written

    def _write(self, df: DataFrame, kind: str) -> str:
        name = f"{kind}/{uuid.uuid4().hex}"
        self.own.add(name)
        df.write.parquet(f"{self.folder}/{name}")
        return name

    def manifest(self) -> tuple[int, dict]:
        """Number and content of the manifest that holds; 0 before the first fold."""
        number = max((int(n) for n in list_names(self.spark, f"{self.folder}/manifest") if n.isdigit()), default=0)
        return number, json.loads(read_text_file(self.spark, f"{self.folder}/manifest/{number}")) if number else EMPTY

    def land(self, entries: DataFrame) -> None:
        """Append entries. A batch may land in any order, in parts, and again."""
        self._write(entries.select(*(c.split()[0] for c in ENTRIES.split(", "))), "log")

    def _landed(self, manifest: dict) -> list[str]:
        """Finished log folders that no fold has taken in."""
        names = [f"log/{n}" for n in list_names(self.spark, f"{self.folder}/log")]
        return [n for n in names if n not in manifest["folded"] and "_SUCCESS" in list_names(self.spark, f"{self.folder}/{n}")]

    def _stored(self, schema: str, names: list[str | None]) -> DataFrame:
        paths = [f"{self.folder}/{n}" for n in names if n]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _entries(self, manifest: dict, landed: list[str]) -> DataFrame:
        entries = self._stored(ENTRIES, [manifest["rest"], *landed])
        return entries if manifest["through"] is None else entries.where(F.col("batch_id") > manifest["through"])

    def _contents(self, manifest: dict, entries: DataFrame) -> DataFrame:
        """The snapshot with ``entries``, all of which are newer, applied to it."""
        snapshot = self._stored(CONTENTS, [manifest["snapshot"]])
        rows = snapshot.select(F.lit(None).cast("bigint").alias("entry_id"), "batch_id", "store_id", "key", "value",
                               F.lit(False).alias("removed")).unionByName(entries)
        last = rows.groupBy("store_id", "key").agg(
            F.max_by(F.struct("value", "removed", "batch_id"), F.struct("batch_id", "entry_id")).alias("last"))
        return last.where("not last.removed").select("store_id", "key", "last.value", "last.batch_id")

    def read(self) -> DataFrame:
        """Current contents: ``store_id, key, value, batch_id`` of the batch that set it."""
        _, manifest = self.manifest()
        landed = self._landed(manifest)
        if not landed and not manifest["rest"]:
            return self._stored(CONTENTS, [manifest["snapshot"]])
        return self._contents(manifest, self._entries(manifest, landed))

    def stored_rows(self) -> int:
        """How many stored rows a reader of the current contents has to read."""
        _, manifest = self.manifest()
        return (self._stored(CONTENTS, [manifest["snapshot"]]).count()
                + self._stored(ENTRIES, [manifest["rest"], *self._landed(manifest)]).count())

    def fold(self, through: int | None = None) -> dict[str, int]:
        """Fold all entries up to batch ``through`` (all landed ones without it).

        Batches up to there must have landed. Returns how many stored rows a reader had
        to read before, and how many now.
        """
        number, manifest = self.manifest()
        landed, before = self._landed(manifest), self.stored_rows()
        entries = self._entries(manifest, landed)
        newest = entries.agg(F.max("batch_id")).first()[0]
        cut = max((n for n in (newest if through is None else through, manifest["through"]) if n is not None), default=None)
        if cut is None:
            return {"rows_before": before, "rows_after": before}
        later = entries.where(F.col("batch_id") > cut)
        after = {"snapshot": self._write(self._contents(manifest, entries.where(F.col("batch_id") <= cut)), "snapshot"),
                 "rest": self._write(later, "rest") if newest is not None and newest > cut else None,
                 "folded": [*manifest["folded"], *landed], "through": cut}
        write_text_file(self.spark, f"{self.folder}/manifest/{number + 1}", json.dumps(after))
        return {"rows_before": before, "rows_after": self.stored_rows()}

    def replaced(self) -> list[str]:
        """Folders that neither the present manifest nor the one before it needs.

        Readers that began before the last fold can still finish.
        """
        number, manifest = self.manifest()
        if number < 2:
            return []
        earlier = json.loads(read_text_file(self.spark, f"{self.folder}/manifest/{number - 1}"))
        needed = {m[kind] for m in (manifest, earlier) for kind in ("snapshot", "rest")}
        kept = [f"{kind}/{n}" for kind in ("snapshot", "rest") for n in list_names(self.spark, f"{self.folder}/{kind}")]
        there = [f"log/{n}" for n in list_names(self.spark, f"{self.folder}/log")]
        return [n for n in kept if n not in needed] + [n for n in there if n in earlier["folded"]]

    def clean(self) -> list[str]:
        """Remove replaced folders that this object has written; returns those of earlier runs, which stay."""
        names = self.replaced()
        for name in names:
            if name in self.own:
                remove_own_output(self.spark, f"{self.folder}/{name}")
        return [n for n in names if n not in self.own]
