"""CLI entry point for the corpus reports: `python -m wattpanel.llm REPORT --data-dir ...`."""

from wattpanel.cli import main
from wattpanel.llm import queries

REPORTS = (
    queries.language_model_scores,
    queries.secret_spans,
    queries.license_labels,
    queries.url_verdicts,
    queries.nearest_neighbors,
    queries.benchmark_leaks,
    queries.page_texts,
    queries.source_mixture,
    queries.near_duplicate_components,
    queries.toxicity_scores,
)

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
