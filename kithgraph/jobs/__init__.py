"""End-to-end jobs from input paths to output directories: the four reports, the loaders and data quality checks."""
