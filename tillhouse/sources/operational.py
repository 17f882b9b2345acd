"""Versioned operational tables that persist across job runs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import PRIMARY_KEYS
from tillhouse.sources import paths
from tillhouse.sources.outputs import Outputs
from tillhouse.sources.stores import FolderStore
from tillhouse.sources.topics import FolderTopic, Topic


class OperationalTables:
    """The current customers, products, purchases and sellers tables, seeded from ``initial``.

    Each run writes its tables and messages to its own folder. A single commit file then commits all of
    its tables atomically, and messages are published only after that. A run that fails before committing
    changes nothing, so stock and ledger always stay consistent. Runs must not execute concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, DataFrame],
        topic: Callable[[str], Topic] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self._initial = initial
        self.topic = topic or (
            lambda entity: FolderTopic(spark, f"{root}/topics/{entity}")
        )

    def current(self) -> dict[str, DataFrame]:
        """Return the latest committed version of each table."""
        updated_tables = {
            entity: self.results(run_id).read(entity)
            for entity, run_id in self._last_writers().items()
        }
        return {**self._initial, **updated_tables}

    def results(self, run_id: str) -> FolderStore:
        """Return the store holding a run's output, including its rejected requests."""
        return FolderStore(self.spark, f"{self.root}/runs/{run_id}")

    def apply(
        self, run_id: str, job: Callable[[Outputs, dict[str, DataFrame]], object]
    ) -> None:
        """Run ``job`` on the current tables and commit its results, unless ``run_id`` was already applied."""
        applied_runs = self._applied()
        if applied_runs:
            self._publish(applied_runs[-1])
        if run_id not in applied_runs:
            job(
                Outputs(
                    self.results(run_id),
                    partial(self._outbox, run_id, len(applied_runs)),
                    run_id,
                ),
                self.current(),
            )
            new_versions = dict.fromkeys(
                filter(self.results(run_id).has, PRIMARY_KEYS), run_id
            )
            paths.write_json_atomic(
                self.spark,
                self._note(len(applied_runs), run_id),
                self._last_writers() | new_versions,
            )
            self._publish(run_id)

    def _applied(self) -> list[str]:
        return [
            name.partition("-")[2]
            for name in sorted(
                paths.glob_paths(self.spark, f"{self.root}/applied", "[0-9]*")
            )
        ]

    def _last_writers(self) -> dict[str, str]:
        applied_runs = self._applied()
        return (
            paths.read_json(
                self.spark, self._note(len(applied_runs) - 1, applied_runs[-1])
            )
            if applied_runs
            else {}
        )

    def _note(self, commit_index: int, run_id: str) -> str:
        return f"{self.root}/applied/{commit_index:010}-{run_id}"

    def _outbox(self, run_id: str, commit_index: int, entity: str) -> FolderTopic:
        # Scope by commit index, since an attempt against older table versions may have left stale messages.
        return FolderTopic(
            self.spark, f"{self.results(run_id).root}/outbox/{commit_index}/{entity}"
        )

    def _publish(self, run_id: str) -> None:
        published_marker = f"{self.results(run_id).root}/outbox/published"
        if not paths.exists(self.spark, published_marker):
            commit_index = self._applied().index(run_id)
            for entity in PRIMARY_KEYS:
                outbox = self._outbox(run_id, commit_index, entity)
                if paths.exists(self.spark, outbox.path):
                    self.topic(entity).publish(
                        outbox.read().orderBy("msg_offset"), run_id
                    )
            paths.write_json_atomic(self.spark, published_marker, True)
