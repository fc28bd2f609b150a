"""Run a corpus job and display or write its result."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from cartferry.llm.jobs import JOBS
from cartferry.llm.url_filters import ALLOW, BLOCK
from cartferry.session import build_session


def _site_verdicts(file: str) -> dict[str, str]:
    site_rules = json.loads(Path(file).read_text(encoding="utf-8"))
    if not isinstance(site_rules, dict) or any(
        action not in (ALLOW, BLOCK) for action in site_rules.values()
    ):
        raise argparse.ArgumentTypeError(
            f"expected an object that maps sites to '{ALLOW}' or '{BLOCK}'"
        )
    return site_rules


# Command-line options for job-specific parameters.
JOB_OPTIONS = {
    "target": {"required": True, "help": "new folder for the shards"},
    "shards": {"type": int, "help": "number of shards"},
    "tokenizer": {"help": "byte-level BPE file, if not the one in $TOKENIZER_DIR"},
    "token_limit": {
        "type": int,
        "help": "number of tokens above which a document is marked",
    },
    "site_verdicts": {
        "type": _site_verdicts,
        "help": 'JSON file such as {"example.org/docs/": "block"}',
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    options = {
        name: getattr(arguments, name) for name in JOB_OPTIONS if name in arguments
    }
    result_df = arguments.job(
        build_session(f"cartferry {arguments.job.__name__}"),
        arguments.corpus,
        **options,
    )
    if arguments.report:
        result_df.write.parquet(arguments.report)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m cartferry.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        command = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--corpus", required=True, help="folder with one <table>.parquet per table"
        )
        command.add_argument(
            "--report",
            help="new Parquet folder for the result, in place of showing its first rows",
        )
        for name in list(parameters)[2:]:
            command.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameters[name].default,
                **JOB_OPTIONS[name],
            )
        command.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    main()
