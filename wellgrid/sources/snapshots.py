"""Parquet tables with atomic commits, so that a failure never leaves them partially updated."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wellgrid import storage
from wellgrid.operators.revisions import RevisionRule
from wellgrid.sources.outputs import OutputFolder

_COMMITS, _INPUTS = "commits", "inputs"
_SETTLED, _CHANGES = "current", "changes"
# Compact the changes into the base table once they exceed this fraction of its row count.
_COMPACTION_THRESHOLD = 0.2


@dataclass
class Snapshot:
    """Named Parquet tables as of one commit, and the inputs that this commit ``applied``.

    New rows are written to new folders. They become visible to other readers atomically when
    :meth:`commit` writes the next numbered marker. A marker stores each table's part count rather
    than a file list, so it does not grow with the history. Concurrent writers are not supported.
    """

    output: OutputFolder
    number: int = 0
    applied: list[str] = field(default_factory=list)
    tables: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def latest(cls, output: OutputFolder) -> Snapshot:
        commit_number = storage.get_max_sequence_number(
            output.spark, output.path_of(_COMMITS)
        )
        return cls.as_of(output, commit_number) if commit_number else cls(output)

    @classmethod
    def as_of(cls, output: OutputFolder, commit_number: int) -> Snapshot:
        marker = storage.read_marker(
            output.spark, output.path_of(_COMMITS, str(commit_number))
        )
        return cls(output, commit_number, **json.loads(marker))

    def includes(self, name: str) -> bool:
        """Return whether this or an earlier commit applied the named input."""
        commit_number = storage.get_max_sequence_number(
            self.output.spark, self._claims(name)
        )
        return (
            0 < commit_number <= self.number
            and name in self.as_of(self.output, commit_number).applied
        )

    def _claims(self, name: str) -> str:
        """Return the folder of write-ahead markers for an input.

        A commit records its number here first, so a marker does not prove that it completed.
        """
        return self.output.path_of(_INPUTS, hashlib.sha256(name.encode()).hexdigest())

    def has(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str) -> DataFrame:
        return self._read_parts(table, 0)

    def _read_parts(self, table: str, first_part: int) -> DataFrame:
        metadata = self.tables[table]
        schema = StructType.fromJson(metadata["schema"])
        base_path = self.output.path_of(metadata["folder"])
        part_paths = (
            f"{base_path}/part_no={part}"
            for part in range(first_part, metadata["parts"])
        )
        return (
            self.output.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*part_paths)
            .select(*schema.names)
        )

    def replace(self, table: str, df: DataFrame) -> None:
        self.tables.pop(table, None)
        self.append(table, df)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table and return only those rows, read back from storage."""
        metadata = self.tables.get(table) or {
            "folder": f"{table}/{uuid.uuid4().hex}",
            "parts": 0,
        }
        # A part that was written but never committed is overwritten.
        part_path = self.output.path_of(
            metadata["folder"], f"part_no={metadata['parts']}"
        )
        df.write.partitionBy(*partition_by).parquet(part_path, mode="overwrite")
        self.tables[table] = metadata | {
            "parts": metadata["parts"] + 1,
            "schema": df.schema.jsonValue(),
        }
        return self._read_parts(table, metadata["parts"])

    def forget(self, table: str) -> None:
        """Drop a table from the next commit, keeping its files for readers of earlier snapshots."""
        del self.tables[table]

    def commit(self, applied: Sequence[str] = ()) -> None:
        """Publish the changed tables and record the inputs that were applied to them."""
        self.number, self.applied = self.number + 1, list(applied)
        spark = self.output.spark
        for claim_path in (
            storage.join_path(self._claims(name), str(self.number)) for name in applied
        ):
            if not storage.exists(spark, claim_path):
                storage.write_marker(spark, claim_path)
        marker = json.dumps({"applied": self.applied, "tables": self.tables})
        storage.write_marker(
            spark, self.output.path_of(_COMMITS, str(self.number)), marker
        )


@dataclass(frozen=True)
class MergeOnReadTable:
    """The current row per key, stored in a snapshot as a base table and a change log.

    A small upsert therefore writes only its own rows, regardless of the table's size.
    """

    snapshot: Snapshot
    rule: RevisionRule

    def apply(self, updates: DataFrame) -> None:
        snapshot = self.snapshot
        if not snapshot.has(_SETTLED):
            snapshot.replace(_SETTLED, self.rule.winners(updates))
            return
        snapshot.append(_CHANGES, updates.filter(self.rule.accepts))
        if (
            snapshot.read(_CHANGES).count()
            > _COMPACTION_THRESHOLD * snapshot.read(_SETTLED).count()
        ):
            all_revisions = snapshot.read(_SETTLED).unionByName(snapshot.read(_CHANGES))
            snapshot.replace(_SETTLED, self.rule.winners(all_revisions))
            snapshot.forget(_CHANGES)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` selects keys before the changes are merged."""
        base_df = key_filter(self.snapshot.read(_SETTLED))
        if not self.snapshot.has(_CHANGES):
            return base_df
        return self.rule.upsert(base_df, key_filter(self.snapshot.read(_CHANGES)))
