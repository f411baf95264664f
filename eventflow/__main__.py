"""Packaged entry point: ``python -m eventflow wordcount <text files> [output folder]``.

Counts space-separated words of text files (Java ``split`` rules) and prints every
word with its count, or writes them as Parquet.
"""

from __future__ import annotations

import sys


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] != "wordcount":
        print(__doc__)
        return 2
    from eventflow.plans.text import word_counts
    from eventflow.session import build_session

    spark = build_session(app_name="eventflow-wordcount")
    lines = spark.read.text(argv[1]).withColumnRenamed("value", "line")
    counts = word_counts(lines)
    if len(argv) > 2:
        counts.write.mode("overwrite").parquet(argv[2])
    else:
        for row in counts.toLocalIterator():
            print(row["word"], row["cnt"], sep="\t")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
