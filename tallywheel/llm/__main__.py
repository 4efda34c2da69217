"""Run a corpus job and write its result to a table named after the job in the output directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tallywheel.llm import jobs
from tallywheel.session import build_session
from tallywheel.sources.workspace import Workspace

JOBS = (
    jobs.filter_urls,
    jobs.archive_pages,
    jobs.extract_main_text,
    jobs.apply_quality_rules,
    jobs.classify_quality,
    jobs.simhash_components,
    jobs.edit_near_duplicates,
    jobs.mix_sources,
    jobs.tokenize_documents,
    jobs.shard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallywheel.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", dest="folder", required=True, help="folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder of stored tables"
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--files",
                dest="output_dir",
                required=True,
                help="new folder for the files written",
            )
        if "model_path" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--model", dest="model_path", help="SentencePiece model file"
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    workspace = Workspace(build_session(), options.pop("output"))
    workspace.write(job.__name__, job(workspace.spark, **options)).show()


if __name__ == "__main__":
    main()
