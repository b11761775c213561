"""CLI entry point: `python -m daytally COMMAND`, or `spark-submit daytally/__main__.py COMMAND` on a cluster."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from daytally.cli.arguments import parse
from daytally.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if any day, batch or check failed."""
    options = parse(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return options.command(build_session(options.master), options)
