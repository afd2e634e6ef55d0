"""Fault injection helpers that simulate job failures, restarts and executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from plaintmart.storage.warehouse import Warehouse

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping(
    owner: object,
    method: str,
    when: Callable[..., bool] | None = None,
    after: bool = False,
) -> Iterator[None]:
    """Inject a failure into ``owner.method`` calls whose arguments satisfy ``when``, and expect the block to raise.

    The failure is raised before the original method runs, or just after it if ``after`` is true.
    """
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when and not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse as a new process would, keeping its files but dropping its catalog tables and views."""
    spark = warehouse.spark
    for (database,) in spark.sql(f"SHOW DATABASES LIKE '{warehouse.name}_*'").collect():
        views = {
            row.viewName
            for row in spark.sql(f"SHOW VIEWS IN {database}").collect()
            if not row.isTemporary
        }
        for row in spark.sql(f"SHOW TABLES IN {database}").collect():
            if not row.isTemporary:
                spark.sql(
                    f"DROP {'VIEW' if row.tableName in views else 'TABLE'} {database}.{row.tableName}"
                )
    return Warehouse(spark, warehouse.path())


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().removeRdd(rdd_id)
