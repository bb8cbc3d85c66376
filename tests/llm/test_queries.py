"""Tests for the built-in reports and stages on sample data, edge-case rows and empty tables."""

import base64
import hashlib
import os
import random
import subprocess
import sys
import zlib
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyglass.llm.queries import reports, stages, tables
from tallyglass.llm.quotations import to_conversations, link_replies
from tallyglass.llm.warc import reading
from tallyglass.plans.common import get_query_sql
from tests.llm.corpora import CONFLICTING_COLUMNS, create_corpus, generate_words
from tests.llm.test_decontamination import expected_report
from tests.llm.test_quality import expected_base_metrics
from tests.llm.test_simhash_dedup import expected_groups
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_records,
    run_selected,
    get_sample_data_dir,
    table,
)

REPORTS = [
    "deduplicated_lines",
    "benchmark_contamination",
    "interleaved_shards",
    "sampled_segmentations",
    "quality_verdicts",
    "archive_round_trip",
    "near_duplicate_groups",
    "deduplicated_substrings",
    "benchmark_search",
    "phrase_collocations",
    "simhash_groups",
]


@pytest.fixture(scope="module")
def texts() -> dict:
    return {
        row["doc_id"]: row["text"]
        for row in read_records(get_sample_data_dir(), "documents")
    }


@pytest.mark.parametrize(
    ("report", "scale"),
    [
        (reports.near_duplicate_groups, "sf0.001"),
        (reports.deduplicated_substrings, "sf0.001"),
        (reports.benchmark_search, "sf0.01"),
        (reports.phrase_collocations, "sf0.01"),
    ],
)
def test_reports_match_reference_sql(spark, report, scale):
    result_df = report(spark, get_sample_data_dir(scale))
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, get_query_sql(report), get_sample_data_dir(scale))


def test_simhash_report_matches_reference(spark, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in expected_groups(texts)
    ]
    assert_rows(reports.simhash_groups(spark, get_sample_data_dir()), expected)


def test_contamination_report_matches_reference(spark, texts):
    items = [
        (row["item_id"], row["text"])
        for row in read_records(get_sample_data_dir(), "benchmark")
    ]
    expected = [
        (
            doc_id,
            num_words,
            exact_coverage,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
            proximity_coverage,
        )
        for doc_id, num_words, exact_coverage, item_ids, proximity_coverage, _, is_contaminated in expected_report(
            texts, items
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows(reports.benchmark_contamination(spark, get_sample_data_dir()), expected)


def test_shard_and_quality_reports_use_full_document_text(spark, texts):
    shards_df = reports.interleaved_shards(spark, get_sample_data_dir()).select(
        "doc_id", "size", "text_crc32"
    )
    assert_rows(
        shards_df,
        [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
            for doc_id, text in texts.items()
        ],
    )
    metrics_df = reports.quality_verdicts(spark, get_sample_data_dir()).drop(
        "kept", "failed_rules"
    )
    assert_rows(
        metrics_df,
        [(doc_id, *expected_base_metrics(text)) for doc_id, text in texts.items()],
    )


def test_archive_report_resolves_revisit_payloads(spark, tmp_path):
    pages = [(1, "u", "é"), (2, None, "é"), (3, "u", ""), (4, "u", None)]
    table(spark, tables.PAGES.schema, pages).write.parquet(
        tables.PAGES.path(str(tmp_path))
    )
    text_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        for text in ("é", "")
    )
    expected = [
        (1, 2, text_digest, "revisit", 2),
        (2, 2, text_digest, "response", None),
    ]
    expected += [
        (3, 0, empty_digest, "revisit", 4),
        (4, 0, empty_digest, "response", None),
    ]
    assert_rows(reports.archive_round_trip(spark, str(tmp_path)), expected)


def test_archive_report_reads_records_over_default_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        reading, "read_archives", partial(reading.read_archives, max_record_bytes=1000)
    )
    pages = [(1, "u", "é" * 2000), (2, "u", "é" * 2000), (3, "u" * 20_000, "a")]
    table(spark, tables.PAGES.schema, pages).write.parquet(
        tables.PAGES.path(str(tmp_path))
    )
    report_df = reports.archive_round_trip(spark, str(tmp_path)).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert_rows(report_df, [(1, 4000, 2), (2, 4000, None), (3, 1, None)])


def test_archive_report_raises_on_truncated_archive(spark, tmp_path, monkeypatch):
    read_archives = reading.read_archives

    def truncate_and_read(*args, **kwargs):
        # Simulate corruption by truncating the archive.
        (archive_path,) = tmp_path.rglob("*.warc.gz")
        archive_path.write_bytes(archive_path.read_bytes()[:-5])
        return read_archives(*args, **kwargs)

    monkeypatch.setattr(reading, "read_archives", truncate_and_read)
    table(spark, tables.PAGES.schema, [(1, "u", "a")]).write.parquet(
        tables.PAGES.path(str(tmp_path))
    )
    with pytest.raises(RuntimeError, match="1 gap.*cut short at byte 0"):
        reports.archive_round_trip(spark, str(tmp_path), str(tmp_path / "archives"))


def test_stages_drop_expected_rows_and_preserve_schema(spark, tmp_path):
    rng, data_dir = random.Random(0), str(tmp_path)
    article, question, (footer, unique_text) = (
        generate_words(rng, 200),
        generate_words(rng, 30),
        (" ".join(generate_words(rng, 40)) for _ in "ab"),
    )
    texts = {
        1: " ".join(article),
        2: "\n".join(
            " ".join(article[start : start + 20]) for start in range(0, 200, 20)
        ),
        3: " ".join(article).title(),
        4: f"{' '.join(question)}\n{footer}",
        5: f"{unique_text}\n{footer}",
        6: "Too short.",
        7: None,
        8: "",
        9: " ".join(generate_words(rng, 30_000)),
    }
    table(spark, tables.BENCHMARK.schema, [(1, " ".join(question))]).write.parquet(
        tables.BENCHMARK.path(data_dir)
    )
    table(spark, tables.LABELS.schema, [(1, None, None)]).write.parquet(
        tables.LABELS.path(data_dir)
    )
    raw_df = create_corpus(spark, texts).selectExpr(
        "*",
        "0L AS n_chars",
        "'en' AS lang",
        "'extra' AS kept",
        "'extra' AS n_removed_lines",
    )

    def assert_stage_output(df, expected_ids: list[int]) -> None:
        assert df.dtypes == raw_df.dtypes
        assert_rows(
            df.select("doc_id", *CONFLICTING_COLUMNS),
            [
                (doc_id, *["extra"] * len(CONFLICTING_COLUMNS))
                for doc_id in expected_ids
            ],
        )

    assert_stage_output(
        stages.drop_low_quality(spark, raw_df, data_dir), [1, 2, 3, 4, 5, 9]
    )
    assert_stage_output(
        deduped_df := stages.drop_repeated_lines(spark, raw_df, data_dir),
        [1, 2, 4, 5, 6, 7, 8, 9],
    )
    assert_rows(
        deduped_df.filter("n_chars > 0").select("doc_id", "text", "n_chars"),
        [(5, unique_text, len(unique_text))],
    )
    assert_stage_output(
        stages.drop_near_duplicates(spark, raw_df, data_dir), [1, 4, 5, 6, 7, 8, 9]
    )
    assert_stage_output(
        stages.drop_contaminated(spark, raw_df, data_dir), [1, 2, 3, 5, 6, 7, 8, 9]
    )
    encoded_df = stages.encode_pieces(spark, raw_df, data_dir)
    assert_rows(
        encoded_df.select("doc_id", "round_trip").distinct(),
        [(doc_id, True) for doc_id in [*texts, None]],
    )


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("no_rows"))
    for source in (tables.DOCUMENTS, tables.LABELS, tables.BENCHMARK, tables.PAGES):
        pq.write_table(
            pq.read_schema(source.path(get_sample_data_dir())).empty_table(),
            source.path(data_dir),
        )
    return data_dir


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_folder):
    return run_selected(
        request,
        lambda name: assert_rows(getattr(reports, name)(spark, empty_folder), []),
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_return_no_rows_for_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


def test_empty_page_and_message_tables_return_no_rows(spark):
    pages_df = table(spark, tables.PAGES.schema, [])
    assert_rows(reports.get_url_verdicts(pages_df, pages_df), [])
    messages_df = table(
        spark, "message_id bigint, sent bigint, role string, text string", []
    )
    assert_rows(to_conversations(link_replies(messages_df)), [])


def test_broadcast_operators_run_without_package_installed_on_executors(
    tmp_path, texts
):
    script = f"""
import sys
sys.path.append({str(Path(__file__).parents[2])!r})
from tallyglass.llm.queries.reports import benchmark_contamination, sampled_segmentations
from tallyglass.session import build_session
spark = build_session(local_cores=2)
for report in (benchmark_contamination, sampled_segmentations):
    print(report(spark, {get_sample_data_dir()!r}).select("doc_id").distinct().count())
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, timeout=300
    )
    assert list(map(int, stdout.split()[-2:])) == [len(texts)] * 2
