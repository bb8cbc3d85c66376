"""Small edge-case tables. All names, text and numbers are synthetic test data."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallyglass.plans.admissions.table import ADMISSIONS, EXAM_SCORES, MARKS
from tallyglass.plans.cars.prices import CAR_PRICES
from tallyglass.plans.cigarettes.nicotine import CIGARETTE_TESTS
from tallyglass.plans.clinic.pulse import PULSE_RECORDS, READINGS
from tallyglass.plans.corpus.table import CORPUS_FILES, STOP_WORDS
from tallyglass.plans.epidemic.reports import CASE_REPORTS
from tallyglass.plans.exams.table import EXAM_RESULTS
from tallyglass.plans.images.algebra import EMBEDDINGS
from tallyglass.plans.images.digits import DIGIT_IMAGES
from tallyglass.plans.passengers.features import PASSENGERS
from tallyglass.plans.raw_files.parsing import RAW_LINES
from tallyglass.plans.sales.pivots import TAKINGS

NAN = math.nan
FILES_PER_TABLE = 3


def _generate_ids(count: int) -> list[int]:
    """Return unique, non-contiguous IDs, including negative values and values wider than 53 bits."""
    return [3 * i - 20 if i % 4 else 2**60 + i for i in range(count)]


def _inject_missing(
    rng: random.Random, value: float, missing_rate: float = 0.1
) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < missing_rate else value


def _generate_admissions(rng: random.Random) -> list[dict]:
    rows = []
    for stt in _generate_ids(150):
        row = {mark: _inject_missing(rng, rng.randint(20, 100) / 10) for mark in MARKS}
        row |= {
            score: _inject_missing(rng, rng.randint(8, 36) / 4) for score in EXAM_SCORES
        }
        row |= {
            "stt": stt,
            "t1": rng.choice(
                [
                    row["t1"],
                    row["t1"],
                    row["t1"],
                    5.0,
                    5.0,
                    7.0,
                    8.0,
                    0.0,
                    -0.0,
                    -1.5,
                    12.5,
                ]
            ),
            "s3": None,
            "v3": _inject_missing(rng, 0.1),
            "x3": 6.5 if stt == -17 else NAN,
            "d3": 7.3 if row["n3"] is not None else row["d3"],
            "gt": rng.choice(["F", "F", "M", "M", "M", "f", "", None]),
            "dt": rng.choice([None, None, None, NAN, 0.0, -0.0, 1.0, 12.7, -0.5]),
            "kv": rng.choice(["1", "1", "2", "2NT", "2NT", "2nt", "ｚ", "🙂", None]),
            "kt": (
                rng.choice(["A", "A", "A", "A1", "B", "B ", "D1", None])
                if stt != -17
                else "V"
            ),
        }
        rows.append(row)
    return rows


def _generate_exam_results(rng: random.Random) -> list[dict]:
    return [
        {
            "result_no": result_no,
            "row_label": rng.choice("abcdefgh") * rng.choice([1, 1, 2]),
            "stt": rng.choice(
                [-17, -17, None, 999_999, *rng.sample(_generate_ids(150), 3)]
            ),
            "candidate_name": rng.choice(
                ["Ana", " ana ", "", None, 'Q"u\\o\nte', "Ạnh 🙂", "B70"]
            ),
            "score": _inject_missing(
                rng, rng.choice([0.0, 15.0, 20.0, 17.75, -3.5, rng.randint(0, 40) / 2])
            ),
            "attempts": rng.choice([None, 0, 1, 3, 11, 75]),
            "qualified": rng.choice(["yes", "no", "no", "no", "Yes", "n/a", None]),
        }
        for result_no in _generate_ids(120)
    ]


def _generate_pulse_records(rng: random.Random) -> list[dict]:
    names = [
        "Ana Bo",
        "ana Bo",
        " Ana\tBo  Cy ",
        "Éé Ünal",
        "Zoë\u00a0Vu",
        "Solo",
        "",
        "  ",
        None,
    ]
    weights = [
        "64kgs",
        "64.0kgs",
        "141.27lbs",
        "220.5lbs",
        "64",
        "64 kg",
        "64KGS",
        "lbs",
        "-5kgs",
        "7kgs\n",
        None,
    ]
    rows = []
    for record_no in _generate_ids(160):
        sentinel_prefixes = rng.choice(["m", "m", "f", "f", "mf", ""])
        readings = {
            name: rng.choice(["61", "70", "088", "95", "", "err", " 70", "７", None])
            for name in READINGS
        }
        patient = {
            "full_name": rng.choice(names),
            "age": _inject_missing(rng, rng.choice([30.0, 41.5]), 0.4),
        }
        patient |= {
            "weight": rng.choice(weights),
            "patient_id": rng.choice([7, 7, None, rng.randint(10, 40)]),
        }
        readings |= {name: "-" for name in READINGS if name[0] in sentinel_prefixes}
        rows.append(
            {"record_no": record_no}
            | ({} if rng.random() < 0.05 else patient | readings)
        )
    return rows


def _generate_case_reports(rng: random.Random) -> list[dict]:
    locations = [f"Land {i};Europe" for i in range(3)] + ["Big;Asia"] * 8
    locations += [
        "big;asia",
        "report_day;Africa",
        "A.b `c`, d;North America;x",
        "Alone",
        ";Asia",
        "Sp; Asia",
        "",
        None,
    ]
    invalid_dates = [
        "2/30/2023",
        "2023-13-01",
        "2023-3-6",
        " 3/6/2023",
        "3/6/2023\n",
        "3/6/23",
        "31/5/2023",
        "",
        None,
    ]
    rows = []
    for report_id in _generate_ids(300):
        day = date(2023, 3, 1) + timedelta(rng.choice([0, 1, 2, 3, 5, 6, 30, 31]))
        location = rng.choice(locations)
        date_strings = [
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%m/%d/%Y}",
            day.isoformat(),
        ]
        report = {
            "report_id": report_id,
            "received_at": datetime(2023, 4, 2)
            + timedelta(microseconds=rng.randint(0, 40)),
            "site_id": rng.choice([1, 1, 1, None, *rng.sample(range(2, 60), 5)]),
            "report_date": rng.choice(
                invalid_dates if rng.random() < 0.15 else date_strings
            ),
            "country_region": location,
            "confirmed": rng.choice(
                [None, -4, 0, 3000, 3001, 5000, 5001, rng.randint(1, 99) ** 3 // 20]
            ),
            "recovered": (
                None
                if location == "Alone" or rng.random() < 0.45
                else rng.randint(-5, 500)
            ),
            "deaths": rng.choice([None, 0, 2]) if location != "Alone" else None,
        }
        rows += [report] * rng.choice([1, 1, 1, 1, 2, 5])
    return rows


def _generate_passengers(rng: random.Random) -> list[dict]:
    names = [
        "Aa, Mr. Bb",
        "Aa, Mrs. Mr",
        "Cc, ÉMr Miss.",
        "Dd, Master1, Mr",
        "No comma",
        ",",
        "",
        None,
        " Ee,  mr ",
    ]
    names += [
        'Q"uo""te\\, Miss "x"',
        "Line\nbreak, Mr\r\nX\rY",
        "#hash\\",
        '"',
        "\\N",
        "tab\t",
    ]
    return [
        {
            "passenger_id": passenger_id,
            "survived": rng.choice([0, 0, 1, 1, 2, None]),
            "pclass": (pclass := rng.choice([1, 2, 3, 3, 3, 4, 5, None])),
            "full_name": rng.choice(names),
            "sex": rng.choice(
                ["male", "male", "female", "female", "Male", "M", "", None]
            ),
            "age": {4: None, 5: 33.0}.get(
                pclass,
                _inject_missing(rng, rng.choice([12, 18, 60, 140, rng.random() * 70])),
            ),
            "sibsp": rng.choice([0, 0, 1, None]),
            "parch": rng.choice([0, 0, 2, None]),
            "ticket": rng.choice(["NA", "A 1", "", None, " 7 "]),
            "fare": _inject_missing(
                rng, rng.choice([0.0, -0.5, 10.0, 1e-7, 1e9, rng.random() * 99])
            ),
            "cabin": rng.choice([None, None, "", " B2", "C3 C5", "🙂1"]),
            "embarked": rng.choice(["S", "S", "C", "s", "", None]),
        }
        for passenger_id in _generate_ids(200)
    ]


def _generate_sales(rng: random.Random) -> list[dict]:
    return [
        {
            "sold_on": rng.choice([None, *[date(2023, 3, day) for day in range(1, 9)]]),
            "sales_region": rng.choice(
                ["North", "North", "South", "East", "north", "East ", None]
            ),
            "product": rng.choice(["A", "B", "C", "a", None]),
            "category": rng.choice(["Garden", "Kitchen", None]),
            **{
                name: rng.choice([None, 0, -3, rng.randint(1, 99)])
                for name in ("amount", "quantity", "discount")
            },
        }
        for _ in range(90)
    ]


def _generate_cigarette_tests(rng: random.Random) -> list[dict]:
    rows = []
    for test_id in _generate_ids(40):
        tar = rng.randint(10, 30)
        monoxide = rng.randint(10, 20)
        king_size = {
            "kg_tar": _inject_missing(rng, tar),
            "kg_co": monoxide,
            "kg_nic": _inject_missing(rng, 0.01 * tar + rng.random()),
        }
        rows.append(
            {
                "test_id": test_id,
                **king_size,
                "mn_tar": tar,
                "mn_co": 0.1 * tar + 3,
                "mn_nic": rng.random(),
            }
        )
    return rows


def _generate_car_prices(rng: random.Random) -> list[dict]:
    return [
        {
            "car_id": car_id,
            "doors": 5,
            "price": rng.choice(
                [None, 1000, 2000, 3000, 4000, rng.randint(1000, 4000)]
            ),
        }
        | {
            name: rng.choice([None, *range(30)])
            for name in ("age", "km", "weight", "hp", "met_color", "cc")
        }
        for car_id in _generate_ids(70)
    ]


def _generate_digit_images(rng: random.Random) -> list[dict]:
    def make_image() -> list:
        return [
            [rng.choice([0, 0, 0, 0, 0, 255, rng.randint(-9, 300)]) for _ in range(28)]
            for _ in range(28)
        ]

    malformed = [
        None,
        [],
        make_image()[1:],
        [*make_image()[1:], None],
        [*make_image()[1:], [1] * 27],
        [*make_image()[1:], [None] + [0] * 27],
    ]
    malformed += [
        [*make_image()[2:], [1] * 27, [1] * 29],
        [*make_image(), [0] * 28],
        [None],
    ]
    images = [
        *malformed,
        [[0] * 28] * 28,
        [[7] * 28] * 28,
        *[make_image() for _ in range(6)] * 3,
    ]
    return [
        {
            "image_id": image_id,
            "pixels": pixels,
            "digit": rng.choice([None, -1, 10, *range(10)]),
        }
        | {"split_name": rng.choice(["train", "train", "test", "Test"])}
        for image_id, pixels in zip(_generate_ids(len(images)), images)
    ]


def _generate_embeddings(rng: random.Random) -> list[dict]:
    vectors = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *[[_inject_missing(rng, rng.random()) for _ in range(64)] for _ in range(4)],
    ]
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]


def _generate_corpus_files(rng: random.Random) -> list[dict]:
    words = "the The stage stage Stage STAGE scene scene upstage stage2 don't of Café café ЖОЛ ムルカ x_1 3.5".split()
    words += (
        "glorious Glorious dreadfulnesses 🙂 ｚｚｚ 𝒳𝒳𝒳 -- ! ?! ... .) — , ’".split()
        + ["the stage", "red herring"]
    )
    separators = [" "] * 6 + [". ", ".", "\n", "\r\n", "\t", "\u00a0", ""]
    bodies = [None, "", " \n", "...", "stage", "Scene", "the stage.", ". a. .b. "] * 3
    bodies += [
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(1, 60))
        )
        for _ in range(50)
    ]
    bodies += bodies[-5:]
    categories = ["pos", "neg", None, "pos", "neg", "Pos", "book"]
    return [
        {"doc_id": doc_id, "category": categories[i % len(categories)], "body": body}
        for i, (doc_id, body) in enumerate(zip(_generate_ids(len(bodies)), bodies))
    ]


def _generate_raw_lines(rng: random.Random) -> list[dict]:
    def fuzz_csv_line(valid_fields: list[str]) -> str:
        edge_cases = [
            "",
            "NA",
            '"NA"',
            '""',
            "?",
            " 7",
            "+7",
            "1.",
            ".5",
            "-1e3",
            "1d",
            "NaN",
            '"a,""b"""',
            "9" * 19,
            '"open',
        ]
        fields = [
            rng.choice(edge_cases) if rng.random() < 0.08 else field
            for field in valid_fields
        ]
        if fields.count('"open') and sum(field.startswith('"') for field in fields) > 1:
            fields = valid_fields
        return rng.choice(
            [",".join(fields)] * 8
            + [",".join(fields[:3]), ",".join(fields) + ",", ",,", ""]
        )

    header = (
        "age,sex,cp,trestbps,chol,fbs,restecg,thalach,exang,oldpeak,slope,ca,thal,state"
    )
    clinic_fields = "63 M dull 120 230 no 0 150 1 2.3 0 0 1 1".split()
    pulse_fields = "17 Ana 30.5 64kgs 70 71 72 - - -".split()
    log_lines = [
        "1,2,3,4,hen",
        "1,,3,4,",
        "1,2,3",
        "1,two,3,4,owl",
        '"1",2,3,4,x',
        "",
        "5,6,7,8,9",
        "1,2,3,4,5,6",
    ]
    spaced_lines = [
        "1 2. .3 +4 -5",
        "\t1.5  NA 3e2 81 0 ",
        "1 2",
        "1 2 3 4 5 6",
        "x 2 3 4.0 2147483648",
        " \t",
        "",
    ]
    files = [
        ("clinic", [header, *[fuzz_csv_line(clinic_fields) for _ in range(90)]]),
        ("clinic", [header.replace("age", '"an,age"'), ",".join(clinic_fields)]),
        ("clinic", ["unused"]),
        ("clinic", ['"open', "1"]),
        (
            "pulse",
            [
                "\ufeff" + ",".join(pulse_fields),
                *[fuzz_csv_line(pulse_fields) for _ in range(90)],
                "\ufeff1,x",
            ],
        ),
        ("pulse", ["\ufeff", "5"]),
        (
            "coded",
            [
                "ID007QX5",
                "VOID",
                "",
                " ",
                "1a2b3c4",
                "-1.5",
                "9" * 19 + "x1",
                "0" * 30 + "1",
                "1٣2",
            ],
        ),
        ("spaced", ["presz postsz inc year lf", *spaced_lines]),
        (
            "log",
            [
                "a",
                "b",
                "white,red,blue,green,animal",
                *[rng.choice(log_lines) for _ in range(40)],
            ],
        ),
        (
            "log",
            [
                "a",
                "b",
                "",
                "note",
                "animal,red,size",
                "hen,1,2",
                "hen,2,3",
                "owl,x,",
                ",,",
            ],
        ),
        ("log", ["a", "b", "white"]),
        *[
            ("frame", [text])
            for text in [
                '{"a":{"0":1,"1":null},"b":{"2":-2.5e1}}',
                "{}",
                "[1]",
                '{"a":{"0"',
                "",
            ]
        ],
    ]
    return [
        {"file_id": file_id, "line_no": line_no, "layout": layout, "line_text": text}
        for file_id, (layout, lines) in zip(_generate_ids(len(files)), files)
        for line_no, text in enumerate(lines)
    ]


_BUILDERS = {
    ADMISSIONS: _generate_admissions,
    EXAM_RESULTS: _generate_exam_results,
    PULSE_RECORDS: _generate_pulse_records,
    CASE_REPORTS: _generate_case_reports,
    PASSENGERS: _generate_passengers,
    TAKINGS: _generate_sales,
    CIGARETTE_TESTS: _generate_cigarette_tests,
    CAR_PRICES: _generate_car_prices,
    DIGIT_IMAGES: _generate_digit_images,
    EMBEDDINGS: _generate_embeddings,
    CORPUS_FILES: _generate_corpus_files,
    STOP_WORDS: lambda _: [{"word": word} for word in ("the", "of", "t", "don't", "a")],
    RAW_LINES: _generate_raw_lines,
}


def write_tables(
    output_dir: Path, seed: int = 0, rows_per_table: int | None = None
) -> str:
    """Write each table as multiple Parquet files in random row order, optionally limited to ``rows_per_table`` rows."""
    for table, builder in _BUILDERS.items():
        rng = random.Random(f"{table.name} {seed}")
        rows = builder(rng)
        rows = rng.sample(rows, len(rows))[:rows_per_table]
        table_dir = Path(table.path(str(output_dir)))
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            arrow_table = pa.Table.from_pylist(
                rows[part::FILES_PER_TABLE],
                to_arrow_schema(DataType.fromDDL(table.schema)),
            )
            pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")
    return str(output_dir)
