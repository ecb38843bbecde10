"""Stage intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.errors import LedgerError
from ledgerloom.sources.filesystem import (
    ZSTD_OPTIONS,
    NO_SUCCESS_MARKER_OPTIONS,
    Location,
    ScratchFolder,
)

_staged_in_scope: ContextVar[list | None] = ContextVar("staged_in_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is optional only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise LedgerError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ledgerloom-"))
    return Location(spark, sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a unique scratch path in the shared folder."""
    return ScratchFolder(get_shared_folder(spark), prefix)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete all tables staged by this thread inside the block.

    Lazy results may depend on these tables, so write or collect them before the block exits.
    """
    staged_tables = []
    token = _staged_in_scope.set(staged_tables)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for table in staged_tables:
            table.discard()


class Staged:
    """A DataFrame materialized as a scratch table, with metrics collected in the same pass.

    Reading `rows` starts a new plan with accurate size statistics. Each extra keyword argument
    names an aggregate expression whose result is stored in `figures`. For iterative use, pass the
    previous table as `replaces` to discard it once this one is written.
    """

    def __init__(
        self, rows: DataFrame, replaces: Self | None = None, **aggregates: str
    ):
        spark = rows.sparkSession
        self._folder = new_scratch_folder(spark, "staged")
        if (scope := _staged_in_scope.get()) is not None:
            scope.append(self)
        observed_df, observation = (
            observe(rows, **aggregates) if aggregates else (rows, None)
        )
        observed_df.write.options(**NO_SUCCESS_MARKER_OPTIONS, **ZSTD_OPTIONS).parquet(
            str(self._folder)
        )
        self.figures = observation.get if observation else {}
        self.rows = spark.read.schema(rows.schema).parquet(str(self._folder))
        if replaces:
            replaces.discard()

    def discard(self) -> None:
        """Delete the staged files. `rows` can't be read afterwards."""
        self._folder.remove()


def observe(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to `rows`, to be computed during its next action."""
    observation = Observation()
    metrics = [F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()]
    return rows.observe(observation, *metrics), observation
