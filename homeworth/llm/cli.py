"""Run a corpus job from a shell or through spark-submit. All tables are Parquet."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from homeworth.llm import jobs
from homeworth.session import build_session

_JOBS = (
    jobs.exact_dedup,
    jobs.near_dedup,
    jobs.line_dedup,
    jobs.languages,
    jobs.toxicity,
    jobs.lm_scores,
    jobs.token_counts,
    jobs.mix,
    jobs.pack,
    jobs.neighbours,
)
_TABLES = ("table", "labels", "vectors")
_OPTIONS = {
    "table": {
        "help": "documents (doc_id, text), or for neighbours the queries (vec_id, embedding)"
    },
    "out": {"help": "new folder for the result"},
    "model": {"help": "the model folder that an earlier run of this job wrote"},
    "labels": {"help": "table (doc_id, toxic) to learn from"},
    "vectors": {"help": "table (vec_id, embedding) to index"},
    "shingle_words": {"type": int, "help": "words in a shingle"},
    "max_distance": {
        "type": int,
        "help": "most bits in which linked fingerprints differ",
    },
    "min_documents": {
        "type": int,
        "help": "documents that must share a line before it goes",
    },
    "min_lead": {
        "type": float,
        "help": "lead over the runner-up below which a language is ambiguous",
    },
    "held_out": {"help": "SQL condition for the documents not to learn from"},
    "depth": {"type": int, "help": "bytes of context"},
    "vocabulary": {"help": "a .tiktoken file"},
    "weights": {
        "type": json.loads,
        "help": 'weight of each source, as in {"web": 3, "books": 1}',
    },
    "tokenizer": {"help": "a JSON file of the tokenizers library"},
    "capacity": {"type": int, "help": "most tokens in a sequence"},
    "end_id": {"type": int, "help": "the id that ends each document"},
    "word_by_word": {
        "action": "store_true",
        "help": "faster; only for a tokenizer that drops white space",
    },
    "k": {"type": int, "help": "neighbours per query"},
}


def _parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="python -m homeworth.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            flag = f"--{name.replace('_', '-')}"
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                flag, required=is_required, default=argparse.SUPPRESS, **_OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    job, spark = options.pop("job"), build_session()
    tables = {
        name: spark.read.parquet(options[name]) for name in _TABLES if name in options
    }
    print(json.dumps(job(**options | tables), indent=2))
