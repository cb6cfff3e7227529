"""Job discovery. A job is a public function that takes `spark` and `source` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "mart",
    "reports",
    "quality",
    "loads",
    "streaming",
    "sketches",
    "mining",
    "models",
    "extracts",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by function name, in the order of `PACKAGES`."""
    jobs = {}
    for package in (importlib.import_module(f"starmart.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "source"]
                if has_job_signature and not name.startswith("_"):
                    jobs[name] = function
    return jobs
