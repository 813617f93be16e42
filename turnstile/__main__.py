"""Run one job from the command line.

    python -m turnstile JOB LANDING [--rows N] [--out PATH] [--as-of INSTANT] [--store PATH]

JOB is a job name (``python -m turnstile --list`` shows them), LANDING the
folder holding the landed datasets.  The result is shown (``--rows``) or
written as Parquet (``--out``).  ``--as-of`` leaves out schedule snapshots
fetched later; ``--store`` names the lasting store of a load (``reload_tables``
rebuilds it).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from turnstile.catalog import JOBS


def main() -> None:
    parser = argparse.ArgumentParser(prog="turnstile")
    parser.add_argument("job", nargs="?")
    parser.add_argument("landing", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--as-of")
    parser.add_argument("--store")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    spark = SparkSession.builder.appName(f"turnstile-{args.job}").getOrCreate()
    given = {name: value for name, value in (("as_of", args.as_of), ("store", args.store)) if value is not None}
    result = JOBS[args.job](spark, args.landing, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
