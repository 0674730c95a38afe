"""Run one standard report and write it as Parquet to a new output folder.

    python -m orderlake <report> <tables folder> <output folder>

The report names are the functions of ``orderlake.runs``.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from orderlake import runs


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__)
        return 2
    name, root, out = argv
    job = getattr(runs, name, None)
    if job is None or name.startswith("_") or not callable(job):
        print(f"unknown report {name!r}")
        return 2
    spark = SparkSession.builder.appName(f"orderlake-{name}").getOrCreate()
    job(spark, root).write.parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
