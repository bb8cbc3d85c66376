"""Analyses of used car prices."""
