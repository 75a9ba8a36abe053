"""Helpers for inspecting Spark physical plans and execution metrics."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the plan that ``explain`` would print. Capturing stdout is unsafe because all threads share it."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
    assert "Physical Plan" in plan
    return plan


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop join, row-at-a-time Python UDF or single-partition sort."""
    plan = get_query_plan(df, "simple")
    assert not re.search(
        r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan), plan


@dataclass
class ExecutionRecord:
    """Metrics and plans recorded for a block of code, including writes from merges, exports and micro-batches."""

    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    plans: list[str] = field(default_factory=list)
    stages: list[int] = field(default_factory=list)

    def fullest_task(self, spark: SparkSession) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        status_store = spark.sparkContext._jsc.sc().statusStore()
        tasks_by_stage = (
            status_store.taskList(stage_id, 0, 10_000) for stage_id in self.stages
        )
        metrics = (
            tasks.apply(i).taskMetrics()
            for tasks in tasks_by_stage
            for i in range(tasks.size())
        )
        return max(
            task.get().shuffleReadMetrics().recordsRead()
            for task in metrics
            if task.isDefined()
        )

    def assert_scalable(self) -> None:
        assert any("InsertIntoHadoopFsRelationCommand" in plan for plan in self.plans)
        for plan in self.plans:
            assert not re.search(
                r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
            ), plan
            for exchange_id in re.findall(r"Sort \(\d+\)\n.*Exchange \((\d+)\)", plan):
                assert not re.search(
                    rf"\({exchange_id}\) Exchange\n.*\nArguments: SinglePartition", plan
                ), plan


@contextmanager
def record_execution(spark: SparkSession) -> Iterator[ExecutionRecord]:
    """Yield an ``ExecutionRecord`` populated from Spark's listeners on exit. No other jobs may run concurrently."""
    context = spark.sparkContext._jsc.sc()
    sql_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_ids() -> tuple[int, int, int]:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        last = sql_store.executionsList(sql_store.executionsCount() - 1, 1).head()
        return last.executionId(), last.jobs().keys().head(), last.stages().head()

    record, (first_execution, first_job, first_stage) = (
        ExecutionRecord(),
        get_latest_ids(),
    )
    yield record
    last_execution, last_job, last_stage = get_latest_ids()
    record.jobs = last_job - first_job - 1
    executions = (
        sql_store.execution(execution_id)
        for execution_id in range(first_execution + 1, last_execution)
    )
    record.plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    for stage_id in filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage + 1, last_stage),
    ):
        stage = context.statusStore().lastStageAttempt(stage_id)
        record.rows_read += stage.inputRecords()
        record.rows_shuffled += stage.shuffleWriteRecords()
        record.rows_written += stage.outputRecords()
        record.stages.append(stage_id)
