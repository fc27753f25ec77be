"""Model config text to canonical JSON.

Stored configs are JSON or Python-literal text (single quotes, None,
True/False, tuples).  Parsing uses ``json`` and ``ast.literal_eval`` from
the standard library inside an Arrow-batched pandas UDF; the facts pulled
out afterwards (layer count, learning rate) are read back with Spark's
JSON path functions.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(value):
    if isinstance(value, dict):
        return {str(k): _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    return value


def canonical_json(text: str | None) -> str | None:
    """The config as compact JSON with sorted keys, or None when it parses neither way."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    try:
        return json.dumps(_plain(value), sort_keys=True, separators=(",", ":"), allow_nan=False)
    except (TypeError, ValueError):
        return None


@F.pandas_udf(T.StringType())
def _canonical_udf(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_json)


def params_json(col: Column | str) -> Column:
    """Canonical JSON of a config text column."""
    return _canonical_udf(F.col(col) if isinstance(col, str) else col)


def layer_count(json_col: Column) -> Column:
    """Entries of the top-level ``layers`` list, NULL when absent."""
    return F.json_array_length(F.get_json_object(json_col, "$.layers")).cast("int")


def learning_rate(json_col: Column) -> Column:
    """``optimizer.config.learning_rate`` as a double, NULL when absent."""
    return F.get_json_object(json_col, "$.optimizer.config.learning_rate").try_cast("double")
