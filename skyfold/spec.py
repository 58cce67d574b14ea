"""Metric specs: which topic feeds which metric, and where results go.

``metric_specs`` is a configuration table with one row per metric.  It is
read once per job, checked to be small, and turned into literal expressions,
so that topic filters reach the Parquet scan as pushed-down ``IN`` filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The collection a result goes to when its topic has no override.
DEFAULT_COLLECTION = "stats"
# The key every result message carries, whatever the input key was.
RESULT_KEY = "count_and_sum"


@dataclass(frozen=True)
class MetricSpec:
    metric: str
    field_name: str
    input_topic: str
    result_topic: str | None = None
    collection: str | None = None
    low_value: float | None = None
    high_value: float | None = None
    unit: str | None = None

    @property
    def computed(self) -> bool:
        """A metric is computed when it has a result topic."""
        return self.result_topic is not None

    @property
    def destination(self) -> str:
        """The collection its results are routed to."""
        return self.collection if self.collection is not None else DEFAULT_COLLECTION


def load_specs(specs_df: DataFrame, computed_only: bool = False) -> list[MetricSpec]:
    """Read the spec table, fixed configuration with one row per metric, into driver-side objects."""
    specs = [MetricSpec(**r.asDict()) for r in specs_df.collect()]
    specs.sort(key=lambda s: s.metric)
    return [s for s in specs if s.computed] if computed_only else specs


def lookup(specs: list[MetricSpec], key_col: Column | str, key_attr: str, value_attr: str) -> Column:
    """CASE expression mapping ``key_attr`` values of the specs to ``value_attr`` values.

    Keys are compared exactly; an unmatched key gives null.
    """
    key = F.col(key_col) if isinstance(key_col, str) else key_col
    pairs = [(getattr(s, key_attr), getattr(s, value_attr)) for s in specs
             if getattr(s, key_attr) is not None]
    if not pairs:
        return F.lit(None)
    expr = None
    for k, v in pairs:
        cond = key == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def input_topics(specs: list[MetricSpec]) -> list[str]:
    """The subscribed topics, each once, sorted."""
    return sorted({s.input_topic for s in specs})


def topic_filter(specs: list[MetricSpec], topic_col: str = "topic") -> Column:
    """Exact match against the subscribed input topics (pushed to the scan)."""
    topics = input_topics(specs)
    if not topics:
        return F.lit(False)
    return F.col(topic_col).isin(topics)
