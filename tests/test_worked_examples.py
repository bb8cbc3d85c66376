"""Check jobs against hand-computed results on small synthetic inputs, each with a tie, a null and an edge case."""

from datetime import date, datetime
from math import log, nan

import pytest

from tallyglass.plans.clinic import pulse
from tallyglass.plans.corpus import reviews, words
from tallyglass.plans.corpus.table import CORPUS_FILES, STOP_WORDS
from tallyglass.plans.epidemic import totals
from tallyglass.plans.epidemic.reports import CASE_REPORTS
from tallyglass.plans.exams.selections import lookup_by_label
from tallyglass.plans.exams.table import EXAM_RESULTS
from tallyglass.plans.passengers.features import PASSENGERS, passenger_features
from tests.support import assert_rows, table

MORNING = datetime(2023, 4, 1, 8)
EVENING = datetime(2023, 4, 1, 20)
INPUT_ROWS = {
    pulse.PULSE_RECORDS: [
        (1, 7, "Zoë Ng", 30.0, "50kgs", "-", "-", "-", "60", None, "80"),
        # Duplicate of the previous patient: 111 lbs converts to 50 in whole kilograms.
        (2, 8, "Zoë  Ng Jr", 30.0, "111lbs", "-", "-", "-", "99", "99", "99"),
        (4, None, "Bo", nan, "90kgs", "", "100", "110", "-", "-", "-"),
        (8, 9, "Al Ré", 50.0, "64", "err", None, None, "-", "-", "-"),
        (9, *[None] * 10),
    ],
    PASSENGERS: [
        (1, 1, 1, "Ash, Mrs. Mr Jo", "female", 12.0, 0, 0, "t", 9.5, "C12 C14", "S"),
        (2, 0, 1, "Elm, Mrx. Al, Jr", "Male", 61.0, 1, 2, "t", nan, "", None),
        (3, None, 1, "Oak", "male", nan, None, 0, None, 0.0, None, "Q"),
        (4, 0, None, None, None, None, 0, 1, None, None, " B", "C"),
    ],
    CASE_REPORTS: [
        (1, EVENING, 1, "3/6/2023", "B;Asia", 99, 9, 9),
        (2, EVENING, 1, "2023-03-06", "B;Asia", 10, None, 1),
        (2, EVENING, 1, "2023-03-06", "B;Asia", 10, None, 1),
        (3, MORNING, 1, "03/06/2023", "B;Asia", 77, 7, 7),
        (4, MORNING, 1, "3/7/2023", "B", 5, 2, -1),
        (5, MORNING, 2, "3/7/2023", "A;Europe", 15, 1, None),
        (6, MORNING, 3, "3/9/2023", ";Asia", 4, 0, 0),
        (7, MORNING, None, "3/7/2023", "C;Asia", 500, 0, 0),
        (8, MORNING, 4, "2/30/2023", "C;Asia", 500, 0, 0),
    ],
    EXAM_RESULTS: [
        (result_no, label, None, "Kim", nan if label == "d" else 1.0, 1, "no")
        for result_no, label in enumerate("hbdBhhf")
    ],
    STOP_WORDS: [("the",)],
    CORPUS_FILES: [
        (1, "pos", "The stage glows"),
        (2, "pos", "the stage glows !"),
        (3, "neg", "the scene glows"),
        (4, "neg", "the scene -- stage"),
        (5, "book", "the unconscientious glows curious"),
        (6, None, "Stage the stage..scene glows!"),
        (7, "book", None),
    ],
}

EXPECTED_ROWS = {
    pulse.pulse_patients_clean: [
        (1, 7, "Zo", "Ng", "f", 30.0, 50.0),
        (4, None, "Bo", None, "m", 40.0, 90.0),
        (8, 9, "Al", "Ré", "m", 50.0, 90.0),
    ],
    pulse.pulse_readings_tidy: [
        (1, 7, "f", "00-06", 60.0, 60.0),
        (1, 7, "f", "06-12", None, 70.0),
        (1, 7, "f", "12-18", 80.0, 80.0),
        (4, None, "m", "00-06", None, 105.0),
        (4, None, "m", "06-12", 100.0, 100.0),
        (4, None, "m", "12-18", 110.0, 110.0),
        *[
            (8, 9, "m", time_slot, None, 105.0)
            for time_slot in ("00-06", "06-12", "12-18")
        ],
    ],
    pulse.pulse_readings_with_patients: [
        (1, 7, "Zo", "Ng", 30.0, 50.0, "f", "00-06", 60.0, 60.0),
        (1, 7, "Zo", "Ng", 30.0, 50.0, "f", "06-12", None, 70.0),
        (1, 7, "Zo", "Ng", 30.0, 50.0, "f", "12-18", 80.0, 80.0),
        (4, None, "Bo", None, 40.0, 90.0, "m", "00-06", None, 105.0),
        (4, None, "Bo", None, 40.0, 90.0, "m", "06-12", 100.0, 100.0),
        (4, None, "Bo", None, 40.0, 90.0, "m", "12-18", 110.0, 110.0),
        *[
            (8, 9, "Al", "Ré", 50.0, 90.0, "m", time_slot, None, 105.0)
            for time_slot in ("00-06", "06-12", "12-18")
        ],
    ],
    pulse.pulse_reading_counts: [(18, 9, 5, 5 / 9)],
    pulse.pulse_gaps_by_time_slot: [
        ("m", "00-06", 3, 2 / 3),
        ("m", "06-12", 3, 2 / 3),
        ("m", "12-18", 3, 2 / 3),
        ("f", "00-06", 3, 1 / 3),
        ("f", "06-12", 3, 2 / 3),
        ("f", "12-18", 3, 1 / 3),
    ],
    # The passenger class's median age is 36.5, and the overall mean is rounded half to even.
    passenger_features: [
        (1, 1, 1, "Ash", " Mrs. Mr Jo", "Mrs", "F", 12.0, "Kid", 1, 1, "C", 9.5, "S"),
        (
            2,
            0,
            1,
            "Elm",
            " Mrx. Al",
            None,
            None,
            61.0,
            "Older",
            4,
            0,
            "Unknown",
            None,
            None,
        ),
        (
            3,
            None,
            1,
            "Oak",
            None,
            None,
            "M",
            36.5,
            "Adult",
            None,
            None,
            "Unknown",
            0.0,
            "Q",
        ),
        (4, 0, None, None, None, None, None, 36.0, "Adult", 2, 0, " ", None, "C"),
    ],
    totals.worldwide_daily_totals: [
        (date(2023, 3, 6), 1, 10, 0, 1, None),
        (date(2023, 3, 7), 2, 20, 3, -1, 100.0),
        (date(2023, 3, 9), 1, 4, 0, 0, None),
    ],
    totals.key_countries_pivot: [
        (date(2023, 3, 6), "A", 1, None),
        (date(2023, 3, 6), "B", 2, 10),
        (date(2023, 3, 7), "A", 1, 15),
        (date(2023, 3, 7), "B", 2, 5),
    ],
    lookup_by_label: [
        ("one", 2, "d", "Kim", None),
        ("list", 1, "b", "Kim", 1.0),
        ("list", 6, "f", "Kim", 1.0),
        ("range", 1, "b", "Kim", 1.0),
        ("range", 2, "d", "Kim", None),
        ("range", 3, "B", "Kim", 1.0),
        ("range", 4, "h", "Kim", 1.0),
        ("range", 5, "h", "Kim", 1.0),
    ],
    words.vocabulary_search: [
        ("long", "unconscientious", 1, 1, 1),
        ("ious", "curious", 1, 1, 1),
        ("ious", "unconscientious", 1, 1, 2),
    ],
    # Of 25 tokens, 3 are "scene", 4 "stage" and 5 "glows".
    words.collocations: [
        (
            1,
            "scene",
            "glows",
            2,
            2
            * (
                2 * log(2 / 0.6) + log(1 / 2.4) + 3 * log(3 / 4.4) + 19 * log(19 / 17.6)
            ),
        ),
        (
            2,
            "stage",
            "glows",
            2,
            2
            * (
                2 * log(2 / 0.8)
                + 2 * log(2 / 3.2)
                + 3 * log(3 / 4.2)
                + 18 * log(18 / 16.8)
            ),
        ),
    ],
    words.common_contexts: [
        ("stage", 1, "the", "glows", 2),
        ("stage", 2, "*START*", "the", 1),
        ("stage scene", 1, "the", "glows", 3),
    ],
    words.similar_words: [(1, "glows", 1), (2, "scene", 1), (3, "unconscientious", 1)],
    reviews.review_informative_words: [
        (1, "!", False, 1, 2, "neg", 5 / 3),
        (2, "--", False, 2, 1, "pos", 5 / 3),
        (3, "glows", True, 2, 1, "pos", 5 / 3),
        (4, "stage", True, 2, 1, "pos", 5 / 3),
        (5, "the", True, 2, 2, "pos", 1.0),
    ],
    reviews.sentence_sentiment: [
        (6, 0, "stage the stage", 1, log(5 / 3), "pos"),
        (6, 2, "scene glows!", 1, log(1 / 5), "neg"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("worked"))
    for source, rows in INPUT_ROWS.items():
        table(spark, source.schema, rows).write.parquet(source.path(folder))
    return folder


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_output_matches_expected_rows(spark, data_dir, job):
    assert_rows(job(spark, data_dir), EXPECTED_ROWS[job])


def test_null_map_counts_nan_but_not_empty_strings_or_placeholders(spark, data_dir):
    cells = pulse.null_map(spark, data_dir).collect()
    assert len(cells) == 50
    missing_cells = [cell for cell in cells if cell.n_missing and cell.band < 80]
    expected = [
        (0, "f0612", 1),
        (40, "patient_id", 4),
        (40, "age", 4),
        (60, "m0612", 8),
        (60, "m1218", 8),
    ]
    assert_rows(missing_cells, [(*row, 1, 1, 1.0) for row in expected])


def test_word_report_ranks_top_words_per_preprocessing_stage(spark, data_dir):
    expected = [
        ("raw", 1, "glows", 5, 25, 11),
        ("raw", 2, "the", 5, 25, 11),
        ("no_stop", 1, "glows", 5, 19, 9),
        ("no_stop", 2, "stage", 4, 19, 9),
        ("clean", 1, "glows", 5, 17, 7),
        ("clean", 2, "stage", 5, 17, 7),
    ]
    assert_rows(
        words.corpus_word_report(spark, data_dir).filter("place <= 2"), expected
    )
