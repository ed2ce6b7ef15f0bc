"""CLI entry point for the corpus jobs: `python -m millrace.llm JOB DATA_DIR`."""

import sys

from millrace.cli import main
from millrace.llm.chat import formatted_conversations
from millrace.llm.decontamination import contaminated_documents
from millrace.llm.language import predicted_languages
from millrace.llm.mixing import source_mix
from millrace.llm.neighbours import nearest_neighbours
from millrace.llm.pii import personal_data_report
from millrace.llm.ppm import language_model_scores
from millrace.llm.quality import quality_scores
from millrace.llm.secret_scan import secret_report
from millrace.llm.simhash import near_duplicate_groups

JOBS = (
    predicted_languages,
    near_duplicate_groups,
    contaminated_documents,
    personal_data_report,
    secret_report,
    quality_scores,
    language_model_scores,
    source_mix,
    nearest_neighbours,
    formatted_conversations,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
