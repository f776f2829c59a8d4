"""Reusable DataFrame operators: aggregates, ranks, rows, runs, sketches, graphs and joins."""
