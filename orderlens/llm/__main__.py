"""Entry point for ``python -m orderlens.llm``, which exposes every report in ``queries`` as a subcommand."""

import sys
from collections.abc import Sequence

from orderlens import cli
from orderlens.llm import queries


def main(argv: Sequence[str] | None = None) -> int:
    """Run one report. Return exit code 1 on failure."""
    return cli.main(argv, cli.discover_jobs(queries), "orderlens.llm")


if __name__ == "__main__":
    sys.exit(main())
