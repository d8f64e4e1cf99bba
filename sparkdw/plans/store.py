"""Where loads leave their results: tables, rejected rows and messages.

Below a root folder, append-only tables have a folder ``<Table>/BatchID=N`` per
batch and tables that change in place a whole ``<Table>/snapshot=N``; rejected
rows lie in ``_rejects/<Table>/BatchID=N`` with the rules they break, messages in
``DImessages``.  A repeated load replaces what it wrote before, so nothing is
ever there twice.

Single loads share one root, ``warehouse`` below the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import MESSAGE_SCHEMA, union_all
from ..session import stable_path
from ..sources.files import write_batch
from .common import Loaded

SNAPSHOT_TABLES = {"DimCustomer", "DimAccount", "DimTrade", "Prospect", "FactWatches",
                   "DimBroker", "DimCompany", "DimSecurity", "Financial", "DimDate", "DimTime",
                   "StatusType", "TradeType", "Industry", "TaxRate"}


def _written(df: DataFrame, root: str, name: str, batch_id: int, snapshot: bool = False) -> DataFrame:
    path = write_batch(df, root, name, batch_id, snapshot=snapshot)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _root(spark: SparkSession) -> str:
    return stable_path(spark, "warehouse")


def published(name: str, loaded: Loaded, batch_id: int = 1, columns: tuple[str, ...] = ()) -> DataFrame:
    """Write a load's table, rejects and messages; returns the table (``columns``
    of it, if given) as written."""
    spark = loaded.table.sparkSession
    root = _root(spark)
    if loaded.rejects is not None:
        write_batch(loaded.rejects, f"{root}/_rejects", name, batch_id)
    if loaded.messages:
        logged(name, union_all([m.select(*MESSAGE_SCHEMA.names) for m in loaded.messages]), batch_id)
    table = loaded.table.select(*columns) if columns else loaded.table
    return _written(table, root, name, batch_id, snapshot=name in SNAPSHOT_TABLES)


def logged(job: str, messages: DataFrame, batch_id: int = 1) -> DataFrame:
    """Append a job's messages to the log, in place of those of its last run."""
    return _written(messages, f"{_root(messages.sparkSession)}/DImessages", f"job={job}", batch_id)


def quarantined(job: str, rows: DataFrame, batch_id: int = 1) -> DataFrame:
    """Write rows that break rules, with the ``rules``, to the job's quarantine."""
    return _written(rows, f"{_root(rows.sparkSession)}/_rejects", job, batch_id)


def restated(name: str, table: DataFrame, batch_id: int) -> DataFrame:
    """Write a fact corrected up to a batch, whole, beside the one that loads append to."""
    return _written(table, f"{_root(table.sparkSession)}/_restated", name, batch_id, snapshot=True)
