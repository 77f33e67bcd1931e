"""Command line of the jobs that run until they are stopped.

    spark-submit monsoon/live.py score --servers broker:9092 --models /models --checkpoints /checkpoints
    spark-submit monsoon/live.py intake --servers broker:9092 --folder /incoming --checkpoints /checkpoints

    spark-submit monsoon/live.py adapt --servers broker:9092 --folder /incoming --models /models --checkpoints /checkpoints
    spark-submit monsoon/live.py alert --servers broker:9092 --folder /reports --out /alerts --checkpoints /checkpoints

``score`` reads the order and weather topics and writes the scored topic with the
saved models; ``intake`` publishes each new order file to the order topic. ``adapt``
does the same and writes every order's usual and flood-adapted delivery time;
``alert`` stores an alert for each express order under way in heavy rain or floods. All
need the Kafka connector on the classpath.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from monsoon import config
from monsoon.operators import eta
from monsoon.streaming import jobs


def start(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start the job that ``args`` names."""
    if args.job == "intake":
        jobs.start_order_file_intake(spark, args.folder, args.checkpoints, args.servers)
        return
    if args.job == "adapt":
        jobs.start_live_adaptive_eta(spark, args.servers, args.folder, args.models, args.checkpoints)
        return
    if args.job == "alert":
        jobs.start_live_alerts(spark, args.servers, args.folder, args.out, args.checkpoints)
        return
    terms = eta.load_terms(args.models, eta.SEGMENTS, spark=spark)
    if not terms:
        raise LookupError(f"no trained models in {args.models}")
    jobs.start_live_scoring(spark, args.servers, terms, args.checkpoints)


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Run a live job until it is stopped.")
    commands = parser.add_subparsers(dest="job", required=True)
    options = {"score": ["--models"], "intake": ["--folder"], "adapt": ["--folder", "--models"], "alert": ["--folder", "--out"]}
    for name, own in options.items():
        command = commands.add_parser(name)
        for option in ("--servers", "--checkpoints", *own):
            command.add_argument(option, required=True)
    return parser.parse_args(argv)


if __name__ == "__main__":
    arguments = parse()
    session = config.configure(SparkSession.builder.appName(f"monsoon-{arguments.job}").getOrCreate())
    start(session, arguments)
    session.streams.awaitAnyTermination()
