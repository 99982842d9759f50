"""Command line: run the whole churn job, or one named report over a table folder.

    python -m churnlens job --order-lines PATH --relationships PATH \\
        --run-log PATH --output DIR [--relationships-format csv] [--no-reuse]
    python -m churnlens report NAME --data DIR [--show 20]

The job reads order lines (Parquet) and relationship rows (Parquet or CSV with a
header), stores the feature tables under DIR, writes DIR/churn_predictions.csv
and appends one row to the run-log table.
"""

from __future__ import annotations

import argparse

from churnlens.plans import datasets, modeling
from churnlens.plans.job import JobPaths, run_churn_job
from churnlens.session import build_session
from churnlens.settings import FeatureSettings, ModelSettings
from churnlens.streaming import jobs as streaming_jobs


def _report(name: str):
    for module in (datasets, modeling, streaming_jobs):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlens")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run the whole churn job")
    job.add_argument("--order-lines", required=True)
    job.add_argument("--relationships", required=True)
    job.add_argument("--relationships-format", choices=["parquet", "csv"], default="parquet")
    job.add_argument("--run-log", required=True)
    job.add_argument("--output", required=True)
    job.add_argument("--database", help="catalog database whose tables name the newest outputs")
    job.add_argument("--period", default="3mo")
    job.add_argument("--churn-threshold", type=float, default=-0.5)
    job.add_argument("--n-clients", type=int, default=10_000)
    job.add_argument("--window", type=int, default=-1)
    job.add_argument("--positive-weight", type=float, default=5.0)
    job.add_argument("--no-reuse", action="store_true", help="always rebuild the feature tables")

    report = sub.add_parser("report", help="compute one named report and print it")
    report.add_argument("name")
    report.add_argument("--data", required=True, help="folder holding <table>.parquet")
    report.add_argument("--show", type=int, default=20)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "job":
        paths = JobPaths(args.order_lines, args.relationships, args.run_log, args.output.rstrip("/"), args.database)
        features = FeatureSettings(period=args.period, churn_threshold=args.churn_threshold, n_clients=args.n_clients)
        model = ModelSettings(window=args.window, positive_weight=args.positive_weight)
        predictions = run_churn_job(
            spark, paths, features, model, reuse_features=not args.no_reuse,
            relationships_format=args.relationships_format,
        )
        print(f"{predictions.count()} live predictions written to {paths.predictions}")
    else:
        _report(args.name)(spark, args.data).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
