"""How many rows a query moves between tasks, read from the metrics of its plan."""

from __future__ import annotations


def _written(node) -> int:
    """Rows written by the shuffles of a finished plan, each shuffle once."""
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _written(node.executedPlan())
    if name == "ReusedExchangeExec":
        return 0
    if name.endswith("QueryStageExec"):
        return _written(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    children = node.children()
    return own + sum(_written(children.apply(i)) for i in range(children.size()))


def moved_rows(df) -> int:
    """Run ``df`` and count the rows that its shuffles wrote."""
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    return _written(execution.executedPlan())
