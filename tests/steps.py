"""Helpers for inspecting the query plans and shuffle metrics of a job's materialized steps."""

from contextlib import contextmanager
from contextvars import ContextVar

_materialize_listener = ContextVar("watcher", default=lambda df: None)


def with_materialize_listener(materialize_fn):
    """Wrap the intermediate table writer so it notifies the listener before each write."""

    def notify_and_materialize(parent, df, *partition_by):
        _materialize_listener.get()(df)
        return materialize_fn(parent, df, *partition_by)

    return notify_and_materialize


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching(inspect=plan_of):
    """Yield a list collecting `inspect(df)` for each DataFrame this thread materializes in the block."""
    results = []
    token = _materialize_listener.set(lambda df: results.append(inspect(df)))
    try:
        yield results
    finally:
        _materialize_listener.reset(token)


def _find_shuffles(node):
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield node
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [node.children().apply(n) for n in range(node.children().size())]
    for child in children:
        yield from _find_shuffles(child)


def get_shuffle_subplans(frame):
    """Return the physical plan subtree rooted at each shuffle exchange, as strings."""
    return [
        node.toString()
        for node in _find_shuffles(frame._jdf.queryExecution().executedPlan())
    ]


def largest_shuffle(frame):
    """Execute the DataFrame and return the maximum number of records written by any shuffle."""
    execution = frame._jdf.queryExecution()
    execution.toRdd().count()
    shuffle_metrics = (
        node.metrics() for node in _find_shuffles(execution.executedPlan())
    )
    return max(
        (metrics.apply("shuffleRecordsWritten").value() for metrics in shuffle_metrics),
        default=0,
    )
