"""Column-level helpers built only from native Spark expressions."""
from streamtally.functions.names import normalize_metric_name
from streamtally.functions.time import epoch_millis, floor_time, parse_instant, seconds_between
from streamtally.functions.values import finite_or_null, truncated_rate

__all__ = [
     "normalize_metric_name", "epoch_millis", "floor_time",
    "parse_instant", "seconds_between", "finite_or_null", "truncated_rate",
]
