"""End-to-end jobs that read input paths and commit results to an output folder."""
