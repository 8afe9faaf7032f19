"""End-to-end batch jobs that read input directories or tables and write to output directories."""
