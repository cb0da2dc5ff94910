"""End-to-end jobs, one ``run_*(spark, root)`` function per report or pipeline."""
