"""Results of finished fits, kept in a folder so that no fit is repeated.

A search or an experiment that was stopped goes on after its last finished fit, and experiments
that need the same fit share it, also between processes. Each result is written as a file of its
own once its fit has ended: fits that run side by side don't disturb each other, and one that
was cut off leaves nothing behind that counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SCHEMA = "name string, result string"


class FinishedFits:
    """Results by name. Without a folder they last as long as the object."""

    def __init__(self, spark: SparkSession | None = None, path: str | None = None):
        self.spark, self.path = spark, path
        self._results: dict[str, dict] = {}
        if path is not None:
            try:
                rows = spark.read.schema(SCHEMA).parquet(f"{path}/*").collect()  # a short row per fit
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._results = {r["name"]: json.loads(r["result"]) for r in rows}

    def result(self, name: str, fit: Callable[[], dict]) -> dict:
        """The result kept under ``name``; if there is none, that of ``fit()``, which is then kept.

        The name must say all that the result depends on and the folder's owner doesn't fix."""
        if name not in self._results:
            found = fit()
            if self.path is not None:
                folder = f"{self.path}/{hashlib.sha1(name.encode()).hexdigest()}"
                self.spark.createDataFrame([(name, json.dumps(found))], SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)
            self._results[name] = found
        return self._results[name]
