"""Command-line entry point for the corpus jobs: ``python -m nextpick.llm JOB --input FOLDER``."""

from nextpick import cli
from nextpick.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.chat_examples,
        queries.token_round_trip,
        queries.line_dedup,
        queries.exact_dedup,
        queries.balanced_shards,
        queries.jaccard_components,
        queries.benchmark_contamination,
        queries.language_id,
        queries.toxicity_scores,
        queries.license_scan,
    )
}

if __name__ == "__main__":
    cli.main(jobs=JOBS)
