"""Run one clearstock job from the command line.

    python -m clearstock JOB TABLES_DIR [OUTPUT_DIR] [--checkpoint-dir DIR]
        [--run-date DATE] [--as-of DATE] [--currency CODE] [--avg-months N]
        [--warehouse CODE] [--rolling-window] [--loaded] [--store DIR]

The job reads the input tables of TABLES_DIR. With OUTPUT_DIR the result is
written there as Parquet (a folder that already exists is refused, never
replaced); otherwise its first rows are shown. ``--list`` names every job.
Without run options a job uses its own default run; the options change that run (the
stock clock follows ``--run-date`` unless ``--as-of`` is given, and
``--loaded`` reads tables written by the loaders without de-duplicating).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from clearstock import jobs
from clearstock.config import CampaignConfig
from clearstock.runs import STANDARD_RUN
from clearstock.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def run_config(
    run_date: str | None = None,
    as_of: str | None = None,
    currency: str | None = None,
    avg_months: int | None = None,
    warehouse: str | None = None,
    rolling_window: bool = False,
    loaded: bool = False,
    base: CampaignConfig = STANDARD_RUN,
) -> CampaignConfig | None:
    """The run ``base`` with the options' changes, or None when they change nothing."""
    changes: dict = {}
    if run_date is not None:
        changes["run_date"] = datetime.fromisoformat(run_date)
        changes["as_of"] = changes["run_date"]
    if as_of is not None:
        changes["as_of"] = datetime.fromisoformat(as_of)
    if currency is not None:
        changes["currency"] = currency
    if avg_months is not None:
        changes["avg_months"] = avg_months
    if warehouse is not None:
        changes["warehouse"] = warehouse
    if rolling_window:
        changes["rolling_window"] = True
    if loaded:
        changes["deduplicate"] = False
    return base.replace(**changes) if changes else None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clearstock", description="Run a clearstock job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder of input tables")
    parser.add_argument("output_dir", nargs="?", help="write the result here as Parquet")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and stored tables")
    parser.add_argument("--shuffle-partitions", type=int)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--run-date", help="demand clock, e.g. 2025-01-31 (the stock clock follows it)")
    parser.add_argument("--as-of", help="stock clock, when it differs from the run date")
    parser.add_argument("--currency", help="report currency code")
    parser.add_argument("--avg-months", type=int, help="months averaged and width of the sales window")
    parser.add_argument("--warehouse", help="warehouse analysed")
    parser.add_argument("--rolling-window", action="store_true", help="let the consumption window cross a year")
    parser.add_argument("--loaded", action="store_true", help="tables come from the loaders: skip de-duplication")
    parser.add_argument("--store", help="folder in which jobs keep and find the stored campaign, tiers and stock")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables_dir:
        parser.error("TABLES_DIR is required")
    job = getattr(jobs, args.job)
    parameters = inspect.signature(job).parameters
    own_run = parameters["cfg"].default if "cfg" in parameters else STANDARD_RUN
    cfg = run_config(
        args.run_date,
        args.as_of,
        args.currency,
        args.avg_months,
        args.warehouse,
        args.rolling_window,
        args.loaded,
        base=own_run,
    )
    options = {name: value for name, value in (("cfg", cfg), ("store_dir", args.store)) if value is not None}
    if cfg is not None and "cfg" not in parameters:
        parser.error(f"{args.job} takes no run options")
    if args.store and "store_dir" not in parameters:
        parser.error(f"{args.job} stores nothing and reads no store")
    spark = build_session(checkpoint_dir=args.checkpoint_dir, shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.tables_dir, **options)
    if args.output_dir:
        result.write.parquet(args.output_dir)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
