"""Reading physical plans."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

# Pairs without a join key, Python in the data path, and a window whose ordering follows no partitioning.
_UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|MapIn(?:Pandas|Arrow)|windowspecdefinition\(\S+ (?:ASC|DESC)"
)


def get_physical_plan(df: DataFrame) -> str:
    """The physical plan; once ``df`` has been collected, the one that adaptive execution ended on."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "simple"
    )
    return text.split("== Initial Plan ==")[0]


def find_unscalable_operators(*plans: str) -> list[str]:
    return [
        step for plan in plans for step in _UNSCALABLE_OPERATOR_PATTERN.findall(plan)
    ]


def collect_operator_metrics(df: DataFrame) -> list[tuple[str, int, dict[str, int]]]:
    """Run ``df``, and give the name, the number of columns and the metrics of every step, the last step first."""
    df.collect()

    def walk(node) -> Iterator[tuple[str, int, dict[str, int]]]:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        else:
            metrics = node.metrics()
            known = [
                key
                for key in ("shuffleRecordsWritten", "numOutputRows")
                if metrics.contains(key)
            ]
            yield name, node.output().size(), {
                key: metrics.apply(key).value() for key in known
            }
            for index in range(node.children().size()):
                yield from walk(node.children().apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def count_range_shuffle_map_tasks(df: DataFrame) -> list[int]:
    """Run ``df``, and give the number of tasks that fed each of its shuffles into ranges."""
    df.collect()

    def walk(node) -> Iterator[int]:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        elif name == "Exchange" and node.outputPartitioning().toString().startswith(
            "rangepartitioning"
        ):
            yield node.numMappers()
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan()))
