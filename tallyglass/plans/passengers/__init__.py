"""Demographic and survival analysis of shipwreck passengers."""
