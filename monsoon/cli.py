"""Command-line entry point: run one named query over a folder of raw tables.

    spark-submit monsoon/cli.py compound_risk /data/raw --show 20
    spark-submit monsoon/cli.py build_final_features /data/raw
    spark-submit monsoon/cli.py rain_impact /data/raw --out /data/reports/rain_impact/2025-01-10

``--out`` writes the result as Parquet to a new folder (never over existing
data); without it the first ``--show`` rows are printed. ``--list`` prints the
query names.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import DataFrame, SparkSession

from monsoon import config
from monsoon.plans import model_jobs, queries, stream_queries
from monsoon.sources.files import parquet_sink


def available() -> dict:
    """Every public ``(spark, data_dir)`` query function of the plan modules, by name."""
    found = {}
    for module in (queries, model_jobs, stream_queries):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            sig = inspect.signature(fn)
            extra = [p for p in sig.parameters.values() if p.name not in ("spark", "data_dir")]
            if (
                list(sig.parameters)[:2] == ["spark", "data_dir"]
                and all(p.default is not inspect.Parameter.empty for p in extra)
                and sig.return_annotation in ("DataFrame", DataFrame)
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a weather-aware delivery analytics query.")
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("data_dir", nargs="?", help="folder of raw Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list query names")
    args = parser.parse_args(argv)
    known = available()
    if args.list or not args.query:
        print("\n".join(sorted(known)))
        return 0
    if args.query not in known or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing data_dir; use --list")
    spark = config.configure(SparkSession.builder.appName(f"monsoon-{args.query}").getOrCreate())
    result = known[args.query](spark, args.data_dir)
    if args.out:
        parquet_sink(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
