"""Declared jobs: named stages wired by inputs, with arguments, order
constraints and ``${global_args.x}`` substitution.

A stage names a registered operator (a function of DataFrames and keyword
arguments returning one DataFrame or a tuple of ``n_outputs``). ``run_job``
builds each stage's lazy DataFrame in dependency order; with a
``StageStore`` every output is written once with a completion mark and
reused on a rerun. Nothing is scheduled by hand: each stage is a Spark plan.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.stages import StageStore, fingerprint
from cohortkit.storage import file_state


@dataclass
class Operator:
    name: str
    fn: Callable
    n_outputs: int = 1
    needs_spark: bool = False


REGISTRY: dict[str, Operator] = {}


def register(name: str, n_outputs: int = 1, needs_spark: bool = False):
    """Decorator: make a function available to declared jobs under ``name``."""
    def deco(fn):
        REGISTRY[name] = Operator(name, fn, n_outputs, needs_spark)
        return fn
    return deco


class JobStopped(RuntimeError):
    """Raised when a run is stopped on purpose after a given stage."""


_VAR = re.compile(r"\$\{global_args\.([A-Za-z_][A-Za-z0-9_]*)\}")


def substitute(value, global_args: dict):
    """Replace ``${global_args.x}``; a value that is exactly one reference keeps its type."""
    if isinstance(value, str):
        m = _VAR.fullmatch(value.strip())
        if m:
            return global_args[m.group(1)]
        return _VAR.sub(lambda mm: str(global_args[mm.group(1)]), value)
    if isinstance(value, list):
        return [substitute(v, global_args) for v in value]
    if isinstance(value, dict):
        return {k: substitute(v, global_args) for k, v in value.items()}
    return value


def _order(stages: list[dict]) -> list[dict]:
    by_name = {s["name"]: s for s in stages}
    deps = {s["name"]: {i.split(".")[0] for i in s.get("inputs", [])} | set(s.get("after", [])) for s in stages}
    for n, d in deps.items():
        unknown = d - set(by_name)
        if unknown:
            raise ValueError(f"stage {n!r} depends on unknown stages {sorted(unknown)}")
    done, out = set(), []
    while len(out) < len(stages):
        ready = [s for s in stages if s["name"] not in done and deps[s["name"]] <= done]
        if not ready:
            raise ValueError("the job's stages form a cycle")
        for s in ready:
            out.append(s)
            done.add(s["name"])
    return out


def run_job(spark: SparkSession, spec: dict, store: StageStore | None = None,
            stop_after: str | None = None) -> dict[str, DataFrame]:
    """Run a declared job; returns {"stage.k": DataFrame} for every output
    (and {"stage": DataFrame} for single-output stages).

    With a ``store``, a stage is computed again if its operator's name, its arguments, an input's fingerprint or a file that it
    reads itself has changed since it was written, and reused otherwise."""
    gargs = spec.get("global_args", {})
    outputs: dict[str, DataFrame] = {}
    made_from: dict[str, str] = {}
    for stage in _order(spec["stages"]):
        op = REGISTRY.get(stage["op"])
        if op is None:
            raise ValueError(f"unknown operator {stage['op']!r} in stage {stage['name']!r}")
        args = substitute(stage.get("args", {}), gargs)
        sources = [i if "." in i else f"{i}.0" for i in stage.get("inputs", [])]
        inputs = [outputs[i] for i in sources]
        names = [f"{stage['name']}.{k}" for k in range(op.n_outputs)]

        def compute(inputs=inputs, args=args, op=op):
            res = op.fn(spark, *inputs, **args) if op.needs_spark else op.fn(*inputs, **args)
            res = res if isinstance(res, tuple) else (res,)
            if len(res) != op.n_outputs:
                raise ValueError(f"operator {op.name!r} returned {len(res)} outputs, declared {op.n_outputs}")
            return res

        if store is None:
            for n, df in zip(names, compute()):
                outputs[n] = df
        else:
            cache: dict = {}

            def one(k, compute=compute, cache=cache):
                if "res" not in cache:
                    cache["res"] = compute()
                return cache["res"][k]

            # operators that get the session may read tables; their plan tells which files
            files = {f for k in range(op.n_outputs) for f in one(k).inputFiles()} if op.needs_spark else set()
            mark = fingerprint(op.name, args, [made_from[i] for i in sources], file_state(spark, sorted(files)))
            for k, n in enumerate(names):
                made_from[n] = fingerprint(mark, k)
                outputs[n] = store.materialize(n.replace(".", "_"), lambda k=k: one(k), mark)
        if op.n_outputs == 1:
            outputs[stage["name"]] = outputs[names[0]]
        if stop_after is not None and stage["name"] == stop_after:
            raise JobStopped(f"stopped after stage {stop_after!r}")
    return outputs
