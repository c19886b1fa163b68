"""Run one job from the command line.

    spark-submit catalog_features/__main__.py JOB DATA_DIR [--out PATH] [--format parquet]
    python -m catalog_features JOB DATA_DIR --show 20

Without ``--out`` the first rows are printed; with it the whole result is
written to PATH.
"""

from __future__ import annotations

import argparse

from catalog_features.jobs import JOBS
from catalog_features.session import build_session
from catalog_features.sources.sinks import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="catalog_features", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet tables")
    parser.add_argument("--out", help="write the whole result here")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        write_table(result, args.out, args.format)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
