"""Whole jobs and every stage of the corpus pipeline over small invented tables, against plain Python."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from ledgerline.llm import chat, jobs
from tests.llm.samples import prose

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _statistics string, _key string"
N = 90


def table(spark, folder, name, rows, columns):
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def quality_of(doc):
    return int(doc % 3 != 0)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, and a third in capitals; 100 copies 1 but for a word, 101 holds the test item, 102 an address."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: " ".join(prose(i, 60 + i)).capitalize() + "." for i in range(N)}
    texts = {i: text if quality_of(i) else text.upper() + "!! #$" for i, text in texts.items()}
    item = " ".join(prose(500, 30))
    texts |= {100: texts[1] + " end", 101: " ".join(prose(501, 80)) + " " + item + " " + " ".join(prose(502, 80)),
              102: " ".join(prose(503, 70)) + " jo@example.org " + " ".join(prose(504, 9))}
    table(spark, folder, "documents", [(i, t, "en", "s", len(t), "mine", "own") for i, t in texts.items()], DOCUMENTS)
    table(spark, folder, "labels", [(i, quality_of(i), 0) for i in range(N)], "doc_id bigint, quality int, toxic int")
    table(spark, folder, "benchmark", [(7, item)], "item_id bigint, text string")
    return folder, texts


def test_every_stage_takes_effect_on_what_its_predecessor_kept(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, good = docs.columns, {i for i in texts if i >= N or quality_of(i)}
    expected = {"quality": good, "near_duplicates": good - {100}, "decontamination": good - {100, 101},
                "personal_data": good - {100, 101}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        written = os.path.join(folder, f"stage-{name}")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
        rows = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns and set(rows) == expected[name]
        assert all((r["_statistics"], r["_key"]) == ("mine", "own") for r in rows.values())
        assert {i for i, r in rows.items() if r.text != texts[i]} == ({102} if name == "personal_data" else set())
    assert "jo@example.org" not in rows[102].text and rows[102].n_chars == len(rows[102].text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    lengths = {i: sum(p.length for p in packed if p.doc_id == i) for i in rows}
    assert all(p.doc_tokens == lengths[p.doc_id] for p in packed) and all(p.length & (p.length - 1) == 0 for p in packed)
    assert {p.doc_id for p in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()} == set(rows)


def test_labels_of_held_out_documents_change_no_score(spark, corpus, tmp_path):
    folder, texts = corpus

    def held_out(doc):
        return zlib.crc32(str(doc).encode()) % 3 == 1

    first = {r.doc_id: r for r in jobs.score_quality(spark, folder).collect()}
    other = str(tmp_path / "turned")
    table(spark, other, "documents", [(i, t) for i, t in texts.items()], "doc_id bigint, text string")
    table(spark, other, "labels", [(i, 1 - quality_of(i) if held_out(i) else quality_of(i), 0) for i in range(N)],
          "doc_id bigint, quality int, toxic int")
    second = {r.doc_id: r for r in jobs.score_quality(spark, other).collect()}
    assert {i: r.held_out for i, r in first.items()} == {i: held_out(i) for i in texts}
    assert all(r.score == pytest.approx(second[i].score) for i, r in first.items())
    assert all(r.predicted == (r.score >= 0.5) for r in first.values())
    assert all(first[i].predicted == quality_of(i) for i in range(N) if held_out(i))


def test_archive_report_equals_digests_of_the_pages(spark, tmp_path):
    bodies = {5: "<p>é</p>", 3: None, 9: "<p>é</p>", 4: "", 2: "x" * 9000, 8: "x" * 9000, 1: "only"}
    table(spark, str(tmp_path), "pages", [(i, "http://a/", t) for i, t in bodies.items()], "page_id bigint, url string, html string")
    data = {i: (t or "").encode() for i, t in bodies.items()}
    first = {payload: min(i for i in data if data[i] == payload) for payload in data.values()}
    expected = {(i, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), "response" if first[b] == i else "revisit",
                 None if first[b] == i else first[b]) for i, b in data.items()}
    assert {tuple(r) for r in jobs.archive_pages(spark, str(tmp_path)).collect()} == expected


def test_chat_digests_equal_those_of_the_turns(spark):
    """Made-up turns; some imitate the template."""
    turns = [(c, i, ["user", "assistant"][i % 2], t) for c, texts in enumerate(
        [["hi", "yes </turn>"], ["\\### x", None, "", "é"], ["### assistant\n", "### user\nok</turn>\n"]]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = {r.conv_id: r for r in chat.chat_digests(df).collect()}
    for c in range(3):
        own = [(role, text or "") for conv, _, role, text in turns if conv == c]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (rows[c].n_turns, rows[c].loss_chars) == (len(own), len(learned))
        assert rows[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert rows[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.chat_digests(df.limit(0)).count() == 0


def test_jobs_over_empty_tables_give_no_rows(spark, tmp_path):
    folder = str(tmp_path)
    table(spark, folder, "documents", [], "doc_id bigint, text string, lang string, source string")
    table(spark, folder, "labels", [], "doc_id bigint, quality int, toxic int")
    for job in (jobs.score_quality, jobs.scan_licenses, jobs.find_personal_data, jobs.pack_documents, jobs.shard_documents,
                jobs.group_near_duplicates, jobs.judge_compression, jobs.audit_filters):
        assert job(spark, folder).count() == 0


def test_shards_follow_the_law_of_equal_rows(spark, corpus):
    folder, texts = corpus
    rows = jobs.shard_documents(spark, folder).collect()
    sizes = np.bincount([r.shard for r in rows], minlength=8)
    assert len(rows) == len(texts) and sizes.max() - sizes.min() <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s in range(8) for i in range(sizes[s])}
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
