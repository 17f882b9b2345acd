"""Output destinations for jobs that update the operational tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources.stores import FolderStore, Store
from tillhouse.sources.topics import FolderTopic, Topic


@dataclass(frozen=True)
class Outputs:
    """A store for new table versions, a topic per entity, and the run ID.

    Jobs read the previous version of a table and write the new one here, never overwriting their input.
    Rerunning a job with the same ``run_id`` is therefore idempotent for both tables and messages.
    Run IDs must be unique across all runs of all jobs.
    """

    store: Store
    topic: Callable[[str], Topic]
    run_id: str

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str, run_id: str) -> Outputs:
        """Create outputs with tables in ``root/runs/<run_id>`` and topics, shared by all runs, in ``root/topics``."""
        store = FolderStore(spark, f"{root}/runs/{run_id}")
        return cls(
            store, lambda entity: FolderTopic(spark, f"{root}/topics/{entity}"), run_id
        )

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        messages: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write the tables, then publish the messages, so that no message refers to an unsaved change."""
        self.store.reload_all(**tables)
        if messages:
            publish_tasks = (
                partial(self.topic(entity).publish, df, self.run_id)
                for entity, df in messages.items()
            )
            run_concurrently(self.store.spark, *publish_tasks)
