"""Scoring with a stored boosted-tree dump expressed as plain SQL.

A dump is a node table: (tree_id, node_id, split_feature, split_condition,
yes_id, no_id, missing_id, leaf_value) per model plus a base score. Each
tree becomes a nested CASE expression (null or NaN → missing branch,
value < condition → yes branch, else no); the margin is
ln(b/(1−b)) + Σ leaves. The model is a fixed-size table, so it is read to
the driver to write the SQL; the rows are scored by Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame


def _num(x: float) -> str:
    """A double literal in Spark SQL with full precision (never a decimal)."""
    text = repr(float(x))
    if text in ("inf", "-inf", "nan"):
        return f"CAST('{text}' AS DOUBLE)"
    return text if "e" in text else f"{text}D"


NULL = "CAST(NULL AS DOUBLE)"


def tree_case(nodes: dict[int, dict], node_id: int | None = 0, path: frozenset = frozenset()) -> str:
    """CASE expression of one tree from its node dictionary.

    A route that reaches a node the dump does not define, a split without a
    condition, a leaf without a value, or a cycle gives NULL, so rows routed
    through a damaged part of a dump get a null score instead of a wrong one."""
    if node_id is None or node_id not in nodes or node_id in path:
        return NULL
    n = nodes[node_id]
    path = path | {node_id}
    if n["split_feature"] is None:
        return _num(n["leaf_value"]) if n["leaf_value"] is not None and n["split_condition"] is None else NULL
    if n["split_condition"] is None:
        return NULL
    f = f"CAST(`{n['split_feature']}` AS DOUBLE)"
    cond = _num(n["split_condition"])
    yes, no, miss = n["yes_id"], n["no_id"], n["missing_id"]
    sub_yes, sub_no = tree_case(nodes, yes, path), tree_case(nodes, no, path)
    missing = f"({f} IS NULL OR isnan({f}))"
    if miss is not None and miss == yes:
        return f"CASE WHEN {missing} OR {f} < {cond} THEN {sub_yes} ELSE {sub_no} END"
    if miss is not None and miss == no:
        return f"CASE WHEN {f} < {cond} THEN {sub_yes} ELSE {sub_no} END"
    return (f"CASE WHEN {missing} THEN {tree_case(nodes, miss, path)} WHEN {f} < {cond} THEN {sub_yes} "
            f"ELSE {sub_no} END")


def margin_sql(dump_rows: Sequence) -> str:
    """Margin expression of a whole model from its node rows."""
    trees: dict[int, dict[int, dict]] = {}
    base = None
    for r in dump_rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        trees.setdefault(d["tree_id"], {})[d["node_id"]] = d
        base = d["base_score"]
    if base is None:
        raise ValueError("empty tree dump")
    parts = [_num(math.log(base / (1 - base))) if 0 < base < 1 else NULL]
    parts += [f"({tree_case(nodes)})" for _, nodes in sorted(trees.items())]
    return " + ".join(parts)


def scoring_sql(dump_rows: Sequence, table: str, keep: Sequence[str], threshold: float = 0.5) -> str:
    """One SQL text that scores ``table``: kept columns, margin, probability, prediction."""
    keep_sql = ", ".join(f"`{k}`" for k in keep)
    inner = f"SELECT {keep_sql}, {margin_sql(dump_rows)} AS margin FROM {table}"
    return (f"SELECT {keep_sql}, margin, 1 / (1 + exp(-margin)) AS probability, "
            f"CAST(CASE WHEN margin IS NULL THEN NULL WHEN 1 / (1 + exp(-margin)) >= {_num(threshold)} THEN 1 "
            f"ELSE 0 END AS INT) AS prediction "
            f"FROM ({inner}) AS scored")


def score_with_dump(df: DataFrame, dump: DataFrame, keep: Sequence[str], threshold: float = 0.5) -> tuple[DataFrame, str]:
    """Score ``df`` by the SQL text built from ``dump``; returns (scores, SQL)."""
    rows = dump.collect()
    sql = scoring_sql(rows, "{t}", keep, threshold)
    return df.sparkSession.sql(sql, t=df), sql
