"""CLI entry point for the corpus queries: `python -m tallybridge.llm`."""

import sys

from tallybridge.cli import main
from tallybridge.llm import queries

JOBS = (
    queries.sampled_segmentations,
    queries.substring_dedup,
    queries.near_dedup,
    queries.nearest_vectors,
    queries.language_id,
    queries.personal_data_spans,
    queries.license_scan,
    queries.benchmark_decontamination,
    queries.token_counts,
    queries.tokenizer_alignment,
    queries.fill_in_middle,
)

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
