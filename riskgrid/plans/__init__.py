"""The jobs: cleaning, order features, scoring, fact tables, reports and controls."""
