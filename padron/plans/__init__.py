"""The consolidation jobs: cleaning, consolidation, reports, documents, runs."""
