"""Tests that persisted datasets are invalidated by input content rather than file size or modification time."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyglass import cli
from tallyglass.plans.admissions.admission_model import (
    admission_model_evaluate,
    admissions_prepare_once,
)
from tallyglass.plans.admissions.table import ADMISSIONS, EXAM_SCORES
from tallyglass.sources.manifests import content_digest
from tallyglass.sources.tables import Table
from tallyglass.sources.versions import list_complete_versions
from tests.support import assert_rows

PAIRS = Table("pairs", "a bigint, b bigint")


def write_pairs(path: Path, rows: list[tuple], mtime: int) -> None:
    path.parent.mkdir(exist_ok=True)
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)]
    pq.write_table(pa.table(columns, ["a", "b"]), path, compression="none")
    os.utime(path, (mtime, mtime))


def test_digest_depends_only_on_row_content(spark, tmp_path):
    first_path, second_path = (
        tmp_path / "pairs.parquet" / name
        for name in ("part one.parquet", "two.parquet")
    )

    def write_and_digest(
        first_rows: list[tuple], second_rows: list[tuple], mtime: int
    ) -> str:
        write_pairs(first_path, first_rows, mtime)
        write_pairs(second_path, second_rows, mtime)
        return content_digest(spark, PAIRS, str(tmp_path), f"{tmp_path}/manifest")

    original_digest = write_and_digest([(1, None), (2, 3)], [], 100)
    assert write_and_digest([(2, 3)], [(1, None)], 200) == original_digest
    modified_inputs = [
        [(None, 1), (2, 3)],
        [(1, 3), (2, None)],
        [(1, None), *[(2, 3)] * 3],
    ]
    assert (
        len(
            {
                original_digest,
                *(
                    write_and_digest(rows, [], 50 + i)
                    for i, rows in enumerate(modified_inputs)
                ),
            }
        )
        == 4
    )


def test_digest_reads_only_files_with_changed_size_or_mtime(spark, tmp_path):
    old_path, new_path = (
        tmp_path / "pairs.parquet" / name for name in ("old.parquet", "new.parquet")
    )

    def compute_digest(refresh: bool = False) -> str:
        return content_digest(
            spark, PAIRS, str(tmp_path), f"{tmp_path}/manifest", refresh
        )

    write_pairs(old_path, [(1, 2)], 100)
    original_digest = compute_digest()
    # Deliberately corrupt the file so that any attempt to reread it fails.
    old_path.write_bytes(b"x" * old_path.stat().st_size)
    os.utime(old_path, (100, 100))
    assert (
        compute_digest() == original_digest
        and len(list(list_complete_versions(spark, f"{tmp_path}/manifest"))) == 1
    )
    write_pairs(new_path, [(3, 4)], 200)
    assert compute_digest().startswith("2 rows")
    new_path.unlink()
    assert compute_digest() == original_digest
    write_pairs(old_path, [(1, 9)], 100)
    assert compute_digest() == original_digest != compute_digest(refresh=True)


def test_same_size_input_change_rebuilds_dataset_and_retrains_model(
    spark, odd_tables, tmp_path
):
    data_dir = str(tmp_path)
    input_path = Path(ADMISSIONS.path(str(tmp_path)))

    def write_scores(score: float) -> int:
        raw_table = pq.read_table(ADMISSIONS.path(odd_tables))
        for name in EXAM_SCORES:
            raw_table = raw_table.set_column(
                raw_table.column_names.index(name),
                name,
                pa.array([score] * len(raw_table)),
            )
        pq.write_table(raw_table, input_path, compression="none")
        return input_path.stat().st_size

    file_size = write_scores(1.0)
    assert_rows(
        admission_model_evaluate(spark, data_dir).select("predicted").distinct(), [(0,)]
    )
    assert write_scores(9.0) == file_size
    prepared_df = admissions_prepare_once(spark, data_dir)
    assert_rows(prepared_df.select("dh1").distinct(), [(9.0,)])
    assert_rows(
        admission_model_evaluate(spark, data_dir).select("predicted").distinct(), [(1,)]
    )

    write_scores(9.0)
    assert (
        admissions_prepare_once(spark, data_dir).inputFiles()
        == prepared_df.inputFiles()
    )
    assert cli.main(["admissions_prepare_once", "--data", data_dir, "--refresh"]) == 0
    assert (
        admissions_prepare_once(spark, data_dir).inputFiles()
        != prepared_df.inputFiles()
    )
