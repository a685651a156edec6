"""The command line: one command per job, for a shell, a scheduler or `spark-submit`."""

from __future__ import annotations

import argparse
import logging
import signal
from collections.abc import Sequence

from txnflow.cli.commands import COMMANDS
from txnflow.cli.options import UsageError
from txnflow.plans.ingest import UnusableExport
from txnflow.session import build_session

log = logging.getLogger("txnflow")


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Call `args.run(spark, args)` to execute the parsed command."""
    parser = argparse.ArgumentParser(prog="txnflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, option_groups in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        for add_options in option_groups:
            add_options(subparser)
        subparser.set_defaults(run=handler)
    return parser
