"""The admissions table, with one row per candidate.

``stt`` is the row number, ``gt`` the sex, ``dt`` the ethnic minority code, ``kv`` the region, ``kt`` the
exam block and ``dh1`` to ``dh3`` the entrance exam scores. School mark columns are named ``<subject><term>``.
"""

import math

from tallyglass.sources.tables import Table

# Maths, physics, chemistry, biology, literature, history, geography and foreign language.
SUBJECTS = ("t", "l", "h", "s", "v", "x", "d", "n")
TERMS = (1, 2, 3, 4, 5, 6)


def get_term_mark_columns(term: int) -> list[str]:
    """Return the names of the eight mark columns for a term."""
    return [f"{subject}{term}" for subject in SUBJECTS]


MARKS = [mark for term in TERMS for mark in get_term_mark_columns(term)]
EXAM_SCORES = ["dh1", "dh2", "dh3"]
SCORES = [*MARKS, *EXAM_SCORES]

# Left-closed bins for the subject attainment classes.
ATTAINMENT_EDGES = (0.0, 5.0, 7.0, 8.0, math.inf)
ATTAINMENT_NAMES = ("weak", "average", "fair", "good")
ATTAINMENT_CODES = ("k", "tb", "k", "g")

# Fill value for the ethnic majority, which has no minority code.
MAJORITY_CODE = {"dt": 0.0}

ADMISSIONS = Table(
    "admissions",
    f"stt bigint, {', '.join(f'{mark} double' for mark in MARKS)}, "
    "gt string, dt double, kv string, dh1 double, dh2 double, dh3 double, kt string",
)
