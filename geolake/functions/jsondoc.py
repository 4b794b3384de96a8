"""Strict JSON decoding of manifests and policy documents.

These are few and small, unlike ping lines (see ``sources.jsonlines``), and a
manifest that cannot be read needs the parser's own explanation. The rules are "exactly one JSON value, surrounding white space allowed, the last of
repeated keys wins", so each value is decoded by a small vectorised helper
that runs on the executors over Arrow batches; everything around it (size
caps, filtering, rounding, grouping, writing) stays in Spark.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolake import schemas

# Half of a surrogate pair, which JSON can escape but no text can hold.
LONE_SURROGATE = re.compile("[\\ud800-\\udfff]")

# The helpers below run on executors; ship them with the task by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INT64_MIN, _INT64_MAX = -(1 << 63), (1 << 63) - 1


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def strict_loads(text: str):
    """Decode exactly one JSON value; NaN and Infinity are not JSON."""
    return json.loads(text, parse_constant=_reject_constant)


def json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def as_bigint(value):
    if type(value) is int and _INT64_MIN <= value <= _INT64_MAX:
        return value
    return None


def as_text(value):
    """Text as it is; a lone surrogate becomes the replacement character."""
    return LONE_SURROGATE.sub("\ufffd", value) if isinstance(value, str) else None


def _frame(rows: list[tuple], schema: T.StructType) -> pd.DataFrame:
    """Rows as columns; longs never pass through floats, which would round them."""
    columns = zip(*rows) if rows else [()] * len(schema.fields)
    return pd.DataFrame({f.name: pd.array(list(values), "Int64") if f.dataType == T.LongType()
                         else pd.Series(list(values), dtype=object) for f, values in zip(schema.fields, columns)})


# ----------------------------------------------------------------- manifests

MANIFEST_RESULT = T.StructType([
    T.StructField("status", T.StringType()), T.StructField("md5_type", T.StringType()),
    T.StructField("md5", T.StringType()), T.StructField("source_agency", T.StringType()),
    T.StructField("record_count", T.LongType()), T.StructField("detail", T.StringType()),
])


def decode_manifest(body: bytes):
    """(status, md5_type, md5, source_agency, record_count, detail)."""
    try:
        text = bytes(body).decode("utf-8")
        value = strict_loads(text)
    except (UnicodeDecodeError, ValueError, RecursionError) as exc:
        return ("not_json", None, None, None, None, type(exc).__name__ + ": " + str(exc))
    if not isinstance(value, dict):
        return ("not_object", None, None, None, None, "manifest is JSON " + json_type(value))
    md5 = value.get("md5")
    md5_type = json_type(md5) if "md5" in value else "absent"
    return ("ok", md5_type, as_text(md5), as_text(value.get("sourceAgency")),
            as_bigint(value.get("recordCount")), None)


@F.pandas_udf(MANIFEST_RESULT)
def _decode_manifests(bodies: pd.Series) -> pd.DataFrame:
    rows = [decode_manifest(b) if b is not None else (None,) * 6 for b in bodies]
    return _frame(rows, MANIFEST_RESULT)


def decode_manifest_col(body) -> Column:
    """Struct of the decoded manifest; pass null for bodies not to be read."""
    return _decode_manifests(F.col(body) if isinstance(body, str) else body)


# --------------------------------------------------------- policy documents

POLICY_RESULT = T.StructType([
    T.StructField("readable", T.BooleanType()),
    T.StructField("statements", T.ArrayType(schemas.RULE)),
    T.StructField("detail", T.StringType()),
])


def _as_list(value):
    if value is None:
        return None
    return list(value) if isinstance(value, list) else [value]


def _json_text(value) -> str:
    if isinstance(value, str):
        return as_text(value)
    return json.dumps(value, separators=(",", ":"))


def decode_policy(document: str):
    """(readable, statements, detail) of one stored policy document."""
    try:
        doc = strict_loads(document)
    except (ValueError, RecursionError) as exc:
        return (False, None, str(exc))
    if not isinstance(doc, dict) or not isinstance(doc.get("Statement"), list):
        return (False, None, "no Statement list")
    out = []
    for index, stmt in enumerate(doc["Statement"]):
        if not isinstance(stmt, dict):
            return (False, None, f"statement {index} is not an object")
        principal = stmt.get("Principal")
        if principal is None:
            principals = None
        elif principal == "*":
            principals = ["*"]
        elif isinstance(principal, dict):
            principals = [_json_text(v) for v in _as_list(principal.get("ID")) or []]
        else:
            principals = [_json_text(v) for v in _as_list(principal)]
        not_action = "NotAction" in stmt and "Action" not in stmt
        actions = _as_list(stmt.get("NotAction") if not_action else stmt.get("Action"))
        conditions = []
        for test, block in sorted((stmt.get("Condition") or {}).items()):
            if isinstance(block, dict):
                for key, values in sorted(block.items()):
                    conditions.append((test, key, [_json_text(v) for v in _as_list(values)]))
        out.append((index, as_text(stmt.get("Sid")), as_text(stmt.get("Effect")), principals,
                    [_json_text(a) for a in actions] if actions is not None else None,
                    not_action,
                    [_json_text(r) for r in _as_list(stmt.get("Resource"))] if "Resource" in stmt else None,
                    conditions))
    return (True, out, None)


@F.pandas_udf(POLICY_RESULT)
def _decode_policies(documents: pd.Series) -> pd.DataFrame:
    rows = [decode_policy(d) if d is not None else (False, None, "null document") for d in documents]
    return pd.DataFrame.from_records(rows, columns=["readable", "statements", "detail"])


def decode_policy_col(document) -> Column:
    return _decode_policies(F.col(document) if isinstance(document, str) else document)
