"""Command-line interface. Run with ``python -m playmart <command>`` or via ``spark-submit``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playmart.cli.arguments import build_parser
from playmart.maintenance.delivery import UnfinishedMergeError
from playmart.plans.gate import QualityGateError
from playmart.plans.parsing import RejectedInputError
from playmart.plans.publishing import UnfinishedDeliveryError
from playmart.session import build_session, temporary_scratch

_EXPECTED_ERRORS = (
    RejectedInputError,
    NotADirectoryError,
    QualityGateError,
    UnfinishedDeliveryError,
    UnfinishedMergeError,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_scratch(spark):
            args.handler(spark, args)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"playmart: {error}") from error
