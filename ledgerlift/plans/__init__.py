"""Whole jobs built from the operators: the migration run, its restart and its report."""
