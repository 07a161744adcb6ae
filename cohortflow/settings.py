"""Job settings: the pseudonym secret, the reference day and the work folder.

Settings come, in order, from an explicit argument, the Spark conf
(``spark.cohortflow.<name>``) and the environment (``COHORTFLOW_<NAME>``).
The secret is never given a default: masking without one is an error.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.cohortflow."
ENV_PREFIX = "COHORTFLOW_"


class SettingError(ValueError):
    """A required job setting is missing or invalid."""


def _lookup(spark: SparkSession | None, name: str) -> str | None:
    if spark is not None:
        value = spark.conf.get(CONF_PREFIX + name, None)
        if value:
            return value
    return os.environ.get(ENV_PREFIX + name.upper()) or None


def resolve_secret(spark: SparkSession | None, secret: str | None = None) -> str:
    """Return the pseudonymisation secret, failing when it is unset or empty."""
    value = secret if secret is not None else _lookup(spark, "secret")
    if value is None or value == "":
        raise SettingError(
            "a non-empty pseudonymisation secret is required: pass secret=, or set "
            f"{CONF_PREFIX}secret or {ENV_PREFIX}SECRET"
        )
    return value


def resolve_today(spark: SparkSession | None, today: str | _dt.date | None = None) -> _dt.date:
    """Reference day for ages; defaults to the current UTC date."""
    value = today if today is not None else _lookup(spark, "today")
    if value is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def resolve_experiment(spark: SparkSession | None, experiment: str | None = None) -> str:
    return experiment or _lookup(spark, "experiment") or "cohortflow-readmission"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder is created and set as the
    checkpoint dir; on a cluster the setting is required, since a machine-local
    folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise SettingError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="cohortflow-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``spark.cohortflow.warehouse`` or a
    ``cohortflow`` folder beside the checkpoints (the checkpoint dir Spark
    reports already sits in its own per-application subfolder)."""
    explicit = _lookup(spark, "warehouse")
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/cohortflow"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
