"""Run one named query from the command line and write its result as Parquet.

    python -m tabrisk QUERY FOLDER OUT      run QUERY on the tables in FOLDER, write to OUT
    python -m tabrisk --list                list the query names
"""

from __future__ import annotations

import inspect
import sys

from tabrisk.plans import evaluation, exploration, features, inputs, modeling, preparation, quality, report, splits
from tabrisk.plans import submissions
from tabrisk.streaming import jobs as streaming

_MODULES = (exploration, features, inputs, splits, evaluation, preparation, modeling, quality, submissions, report,
            streaming)


def catalogue() -> dict:
    """Every public query: functions of (spark, folder, ...) that return a DataFrame and need nothing more."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            returns = fn.__annotations__.get("return")
            if [p.name for p in params[:2]] == ["spark", "folder"] and not required and returns == "DataFrame":
                out[name] = fn
    return out


def main(argv: list[str]) -> int:
    queries = catalogue()
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(queries)))
        return 0
    if len(argv) != 3 or argv[0] not in queries:
        print(__doc__, file=sys.stderr)
        return 2
    from tabrisk.session import local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    name, folder, out = argv
    queries[name](spark, folder).write.mode("overwrite").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
