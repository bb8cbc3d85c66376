"""The exam results table, with one row per exam sitting.

``result_no`` is the unique key and gives the insertion order. ``row_label`` is not unique. ``stt``, the candidate
number, is a foreign key to the admissions table and may be null or unmatched.
"""

from tallyglass.sources.tables import Table

EXAM_RESULTS = Table(
    "exam_results",
    "result_no bigint, row_label string, stt bigint, candidate_name string, score double, attempts bigint, "
    "qualified string",
)
