"""Per-session cache of the base tables every job builds on.

The clean match table, Elo ratings and feature tables are written once per
data folder under the session's shared folder and read back by every later
job, so a session answering many queries computes each only once, and a
lost executor never forces a recomputation from the landed lines.
"""

from __future__ import annotations

import hashlib
import json
import threading

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import clean, features, ratings
from touchline.session import apply_defaults, fit_shuffles, run_dir
from touchline.sources.store import write_table
from touchline.sources.tables import read_result_rows, read_table, table_path

# Raised whenever a change to features or training makes stored models out of date.
MODEL_VERSION = 2

_LOCK = threading.Lock()
_CACHE: dict[tuple[str, str], "Workspace"] = {}


def _stamp(spark: SparkSession, data_dir: str) -> tuple:
    """Names and change times of a folder's entries, on any file system that Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.listStatus(folder) if files.exists(folder) else []
    return tuple(sorted((f.getPath().getName(), f.getModificationTime()) for f in found))


def _landed_bytes(spark: SparkSession, data_dir: str) -> int:
    """Size of the landed result lines."""
    rows = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "result_rows"))
    files = rows.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(rows).getLength() if files.exists(rows) else 0


class Workspace:
    """Lazily written base tables of one data folder in one session."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = run_dir(spark, "workspace")
        self.landed_bytes = _landed_bytes(spark, data_dir)
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def result_rows(self) -> DataFrame:
        return read_result_rows(self.spark, self.data_dir)

    def _once(self, name: str, build, partition_by=None) -> DataFrame:
        with self._lock:
            if name not in self._tables:
                self._tables[name] = write_table(build(), f"{self.root}/{name}", partition_by)
            return self._tables[name]

    def matches(self) -> DataFrame:
        return self._once("matches", lambda: clean.clean_matches(self.result_rows(), self.table("team_aliases")))

    def quarantine(self) -> DataFrame:
        return self._once("quarantine", lambda: clean.incomplete_lines(self.result_rows()))

    def groups(self) -> DataFrame:
        return self._once("groups", lambda: ratings.team_groups(self.matches()))

    def elo(self) -> DataFrame:
        return self._once("elo", lambda: ratings.elo_ratings(self.matches(), self.groups()))

    def features(self, parity: bool = False) -> DataFrame:
        name = "features_parity" if parity else "features"
        return self._once(name, lambda: features.build_match_features(self.matches(), parity, self.elo(), self.groups()))


def model_run(ws: "Workspace", settings: dict | None = None):
    """The training run over this folder's features: loaded if a finished one is stored, else trained.

    Serving and scoring jobs use the stored run (the saved bundle) instead of
    retraining, as a deployed service would.
    """
    from touchline.plans import modeling
    from touchline.session import shared_dir

    settings = settings or {}
    key = hashlib.sha1(json.dumps([MODEL_VERSION, ws.data_dir, ws.stamp, settings], sort_keys=True, default=str).encode()).hexdigest()[:16]
    with ws._lock:
        cached = ws._tables.get(("run", key))
        if cached is not None:
            return cached
        out = f"{shared_dir(ws.spark)}/touchline-models/{key}"
        run = modeling.load_run(ws.spark, out)
        if run is None:
            run = modeling.train_and_select(ws.features(), out, **settings)
        ws._tables[("run", key)] = run
        return run


def workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """The cached workspace of ``data_dir`` for this session (rebuilt if the folder changed)."""
    apply_defaults(spark)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    stamp = _stamp(spark, data_dir)
    with _LOCK:
        ws = _CACHE.get(key)
        if ws is None or getattr(ws, "stamp", None) != stamp:
            ws = Workspace(spark, data_dir)
            ws.stamp = stamp
            _CACHE[key] = ws
        fit_shuffles(spark, ws.landed_bytes)
        return ws
