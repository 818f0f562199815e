"""Test text queries on sample and edge-case data against reference SQL, brute-force search, or held-out labels."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import pytest

from stocktide.llm import corpus, queries, sql
from stocktide.operators import ordering
from stocktide.session import materialize
from tests.compare import assert_matches_sql, collect_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    get_executed_plan,
    split_words,
    write_corpus,
)

WITH_SQL = {
    queries.secret_scan: sql.STRONG_SECRETS_SQL,
    queries.substring_dedup: sql.SUBSTRING_DEDUP_SQL,
    queries.url_filter: sql.URL_FILTER_SQL,
    queries.warc_index: sql.ARCHIVE_RECORDS_SQL,
    queries.jaccard_join: sql.JACCARD_JOIN_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    pages = [
        (page_id, text, text)
        for page_id, text in enumerate([*texts, "x://A.example.NET/en/?q", "x://net"])
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=list(enumerate(texts)), pages=pages
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    sql_columns = [
        name for name, *_ in run_sql(data_dir, f"DESCRIBE ({WITH_SQL[query]})")
    ]
    assert_matches_sql(
        query(spark, data_dir).select(sql_columns), data_dir, WITH_SQL[query]
    )


def test_secret_assignment_span_covers_name_and_value(spark, tmp_path):
    # These credentials are fake.
    hex_key = "0123abcd" * 3
    access_key = "AKIA" + "MADEUP0123456789"
    cases = [
        (f'😀 token = "{hex_key}"', (1, 0, 1), "assign:2:35,hex:11:35", ""),
        (f"{{'API_Key': '{access_key}'}}", (1, 1, 0), "assign:2:33,access:13:33", ""),
        (f"{hex_key}apikey=made-up", (1, 0, 1), "hex:0:25,assign:24:38", ""),
        ("token=short token=token=longer", (1, 0, 0), "assign:12:30", ""),
        ("passwd=madeup user=nobody", (1, 0, 0), "assign:0:13", ",account:19:25"),
        ("password = short", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    data_dir = write_corpus(
        tmp_path, documents=[(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    )
    result_df = queries.secret_scan(spark, data_dir).drop("n_linked")
    assert sorted(collect_rows(result_df)) == [
        (
            doc_id,
            *counts,
            sha256(strong_spans.encode()).hexdigest(),
            strong_spans + weak_spans,
        )
        for doc_id, (_, counts, strong_spans, weak_spans) in enumerate(cases)
    ]
    assert_matches_sql(result_df.drop("spans"), data_dir, sql.STRONG_SECRETS_SQL)


def test_spam_sites_are_blocked_under_every_top_level_domain(spark, tmp_path):
    # These URLs are synthetic.
    sites = [
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
        "no-spam-farm",
    ]
    hosts = [
        f"www.{site}.example.{tld}" for site in sites for tld in ("com", "net", "org")
    ]
    pages = [(page_id, f"https://{host}", "") for page_id, host in enumerate(hosts)]
    result_df = queries.url_filter(spark, write_corpus(tmp_path, pages=pages)).select(
        "host", "verdict"
    )
    assert dict(collect_rows(result_df)) == {
        host: "allow" if "no-spam" in host else "block" for host in hosts
    }


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, lang FROM documents"))
    predictions = queries.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            (doc_id, "zz", "unseen")
            if zlib.crc32(b"%d" % doc_id) % 5 == 0
            else (doc_id, "aa", "seen")
        )
        for doc_id in range(20)
    ]
    result_df = queries.language_id(spark, write_corpus(tmp_path, documents=rows))
    assert set(collect_rows(result_df.select("held_out", "lang_pred"))) == {
        (True, "seen"),
        (False, "seen"),
    }


def test_decontamination_matches_substring_search(spark, sample_dir):
    def load_normalized_texts(table: str, id_col: str) -> dict[int, str]:
        rows = run_sql(
            sample_dir, f"SELECT {id_col}, lower(text) FROM {table} ORDER BY 1"
        )
        return {row_id: " ".join(re.findall(r"\w+", text)) for row_id, text in rows}

    items = load_normalized_texts("benchmark", "item_id")
    texts = load_normalized_texts("documents", "doc_id")
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_rows(
                queries.decontamination(spark, sample_dir).select("doc_id", "item_ids")
            )
        )
        == expected
    )


def test_mixture_matches_corpus_token_count_and_domain_weights(spark, sample_dir):
    total_tokens = sum(
        len(split_words(text))
        for (text,) in run_sql(sample_dir, "SELECT text FROM documents")
    )
    tokens_by_domain = dict(
        collect_rows(
            queries.source_mixing(spark, sample_dir)
            .groupBy("domain")
            .sum("tokens_taken")
        )
    )
    weights = queries.TRAINING_MIXTURE.levels[0].weights
    assert sum(tokens_by_domain.values()) == total_tokens
    assert tokens_by_domain == pytest.approx(
        {domain: weight * total_tokens for domain, weight in weights.items()}, abs=1
    )


@pytest.mark.parametrize("query", [queries.secret_scan, queries.source_mixing])
def test_query_plans_have_no_python_operators(spark, odd_dir, monkeypatch, query):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    for module in (corpus, ordering):
        monkeypatch.setattr(module, "materialize", record_plan_and_materialize)
    record_plan_and_materialize(query(spark, odd_dir))
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans)
    )
