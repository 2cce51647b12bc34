"""End-to-end jobs that read input files or named tables and write warehouse tables and text reports."""
