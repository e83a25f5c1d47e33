"""End-to-end jobs that read sources, apply operators and write results to an output folder."""
