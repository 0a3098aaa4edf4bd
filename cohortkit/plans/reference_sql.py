"""Builders for reference SQL texts (DuckDB dialect) that state what the
binning jobs return: percentile edges with a minimum bin share, bin ids as
the number of inner edges at or below a value, and per-bin aggregates."""

from __future__ import annotations


def valid(col: str) -> str:
    return f"{col} IS NOT NULL AND NOT isnan({col})"


def quantile_edges_cte(table: str, col: str, n_bins: int, min_samples: float | None, where: str = "TRUE") -> str:
    """CTEs v(x) and e(e): merged linear-percentile edges at j/k, with k from
    the minimum bin share (or k = n_bins when ``min_samples`` is None)."""
    cases = []
    for k in range(2 if min_samples is not None else n_bins, n_bins + 1):
        probs = ", ".join(repr(j / k) for j in range(k + 1))
        cases.append(f"WHEN {k} THEN quantile_cont(x, [{probs}])")
    if min_samples is None:
        k_expr = str(n_bins)
    else:
        k_expr = (f"(SELECT greatest(2, least({n_bins}, count(*) // greatest(CAST(floor(count(*) * {min_samples}) "
                  f"AS BIGINT), 1))) FROM v)")
    return (f"v AS (SELECT {col} AS x FROM {table} WHERE {valid(col)} AND ({where})),\n"
            f"q AS (SELECT CASE {k_expr} {' '.join(cases)} END AS e FROM v),\n"
            f"e AS (SELECT CASE WHEN len(list_distinct(e)) = 1 THEN [e[1], e[1]] "
            f"ELSE list_sort(list_distinct(e)) END AS e FROM q)")


def bin_of(x: str) -> str:
    """Number of inner edges of e at or below x."""
    return f"len(list_filter(e[2:len(e) - 1], lambda t: t <= {x}))"


BINS_CTE = ("bins AS (SELECT i AS bin, e[i + 1] AS lower, e[i + 2] AS upper "
            "FROM (SELECT generate_subscripts(e, 1) - 1 AS i, e FROM e) WHERE i < len(e) - 1)")
