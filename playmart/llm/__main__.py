"""Run a single operator: ``python -m playmart.llm <job> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playmart.jobs import get_module_jobs
from playmart.llm import (
    embedding_duplicates,
    fingerprints,
    language,
    licenses,
    mixing,
    near_duplicates,
    packing,
    passages,
    pii,
    toxicity,
)
from playmart.session import build_session, temporary_scratch

_LABELLING_MODULES = (language, pii, toxicity, licenses, fingerprints)
_SELECTION_MODULES = (near_duplicates, passages, embedding_duplicates, mixing, packing)
JOBS = {
    name: job
    for module in _LABELLING_MODULES + _SELECTION_MODULES
    for name, job in get_module_jobs(module).items()
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="playmart.llm", description="Prepare a text corpus."
    )
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument(
        "--data", required=True, help="folder with the corpus's Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_scratch(spark):
        JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
