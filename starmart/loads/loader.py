"""Base class for incremental table loaders."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.journal import Journal
from starmart.storage.scratch import new_scratch_path


class LoadOrderError(ValueError):
    """Raised when a load is submitted before the previous load has completed."""


class Loader(ABC):
    """Applies loads 1, 2, 3, ... to tables under `root`, each exactly once.

    Completed loads are recorded in the target, so rerunning a load is a no-op, and a new instance
    on the same root resumes where the last one stopped. If `root` is omitted, a new directory under
    the session's shared directory is used.
    """

    reads: tuple[str, ...] | None = None
    """The input columns that a load uses, or None for all columns."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "load")).rstrip("/")
        self.journal = Journal(spark, f"{self.root}/_loads")

    def load(self, load_no: int, *inputs: DataFrame) -> None:
        """Apply one load, unless it has already completed. A retry must supply the same rows."""
        if load_no != 1 and f"load-{load_no - 1}" not in self.journal:
            raise LoadOrderError(
                f"load {load_no} needs load {load_no - 1} to have finished"
            )
        self.journal.once(f"load-{load_no}", lambda: self._apply(load_no, *inputs))

    def next_load_no(self) -> int:
        return self.journal.count("load-") + 1

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the target table."""

    @abstractmethod
    def _apply(self, load_no: int, *inputs: DataFrame) -> None:
        """Write one load. Must be idempotent, even if a previous attempt failed partway through."""
