"""Whole jobs composed from the operators: training, feedback, intake, drift, lifecycle."""
