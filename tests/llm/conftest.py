"""Disable Hypothesis deadlines, since Spark jobs from other tests may still be running."""

from hypothesis import settings

settings.register_profile("unhurried", deadline=None)
settings.load_profile("unhurried")
