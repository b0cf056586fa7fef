"""Whole jobs: each reads the stored tables of a folder, composes operators and
returns the result DataFrame.  Every job takes (spark, tables_dir, ...)."""
