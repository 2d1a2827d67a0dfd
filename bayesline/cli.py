"""Command line: the best article for each keyword string, from a stored model.

    python -m bayesline.cli MODEL_PATH "keywords ..." ["more keywords ..."]

Prints the line ``label: <winning title>`` for each string, in their order. The
model is loaded from its stored tables; the corpus is never read again.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from bayesline.plans.articles import winner_lines
from bayesline.sources.store import load_model


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print("usage: python -m bayesline.cli MODEL_PATH KEYWORDS...", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("bayesline").getOrCreate()  # the launcher names the master
    for line in winner_lines(load_model(spark, argv[0]), argv[1:]):
        print(line)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
