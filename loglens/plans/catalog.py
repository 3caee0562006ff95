"""Every batch job of the library by name, for the command line.

A job is a public function of a ``plans`` module that takes a session and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from loglens.plans import (
    cascades,
    error_patterns,
    generated,
    host_runs,
    hot_spots,
    incidents,
    merging,
    metrics,
    models,
    profiles,
    quality,
    revisions,
    runs,
    search,
    selections,
    settings,
    sharing,
    store,
    tasks,
    text_mining,
    thinning,
    timeline,
)


def jobs_of(module: ModuleType) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    found = {}
    for name, function in vars(module).items():
        if inspect.isfunction(function) and function.__module__ == module.__name__ and not name.startswith("_"):
            signature = inspect.signature(function)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
                found[name.removesuffix("_job")] = function
    return found


JOBS = {
    name: job
    for module in (
        cascades, error_patterns, generated, host_runs, hot_spots, incidents, merging, metrics, models, profiles, quality, revisions, runs, search,
        selections, settings, sharing, store, tasks, text_mining, thinning, timeline,
    )
    for name, job in jobs_of(module).items()
}
