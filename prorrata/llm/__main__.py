"""Command-line entry point for the corpus jobs: ``python -m prorrata.llm JOB FOLDER``."""

from prorrata.cli import main
from prorrata.llm import queries

JOBS = (
    queries.exact_dedup,
    queries.jaccard_join,
    queries.decontamination,
    queries.language_id,
    queries.toxicity,
    queries.personal_data,
    queries.token_counts,
    queries.soft_mixing,
    queries.jump_sharding,
    queries.token_ids,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
