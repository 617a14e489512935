"""Each operator against a brute-force version, an exact round trip or labels, on small made-up rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (chat, components, decontamination, licenses, near_duplicates, packing, pii, quality,
                            sharding, vector_search, warc, words)
from ledgerline.llm.jobs import read_tokenizer
from tests.llm.samples import DOCS, ODD, docs_of, prose

def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


# --- words -------------------------------------------------------------------------------------

def test_words_are_found_and_hashed_like_a_regular_expression():
    texts = [*ODD, "Ab aB ab", "é É e", "a-b a_b 1.2"]
    data, at = words.text_bytes(pa.array(texts))
    for table, pattern in ((words.SPACED, r"[^\x20\x09-\x0D]+"),
                           (words.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        starts, ends, first = words.find_words(data, at, table)
        hashes = words.hash_words(data, starts, ends)
        known = {}
        for i, text in enumerate(texts):
            expected = re.findall(pattern, lower(text))
            own = hashes[first[i]: first[i + 1]].tolist()
            assert len(own) == len(expected)
            for word, h in zip(expected, own):
                assert known.setdefault(word, h) == h
        assert len(set(known.values())) == len(known)


# --- quality -----------------------------------------------------------------------------------

def test_quality_is_learned_from_labels_and_holds_on_other_documents(spark):
    good = [" ".join(prose(i, 40 + i)).capitalize() + "." for i in range(60)]
    poor = [" ".join(prose(i, 30 + i)).upper() + "!!" for i in range(60, 120)]
    docs = docs_of(spark, good + poor)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(1, None), (3, 7)],
                                   "doc_id bigint, quality int")
    measured = docs.select("doc_id", quality.statistics("text").alias("statistics"))
    model = quality.learn_quality(measured, labels)
    assert {r.doc_id for r in quality.keep_good(docs, model).collect()} == set(range(60))
    assert quality.keep_good(docs, model).columns == docs.columns


def test_quality_scores_anything_and_without_labels_a_half(spark):
    docs = docs_of(spark, ODD)
    measured = docs.select("doc_id", quality.statistics("text").alias("statistics"))
    none = quality.learn_quality(measured, spark.createDataFrame([], "doc_id bigint, quality int"))
    scores = [r[0] for r in measured.select(none.score("statistics")).collect()]
    assert scores == pytest.approx([0.5] * len(ODD))


# --- near-duplicates ---------------------------------------------------------------------------

def shingle_set(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(w[i: i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()


def brute_components(texts, size, percent):
    sets = [shingle_set(t, size) for t in texts]
    above = list(range(len(texts)))

    def top(i):
        return i if above[i] == i else top(above[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = top(i), top(j)
                above[max(x, y)] = min(x, y)
    return [top(i) for i in range(len(texts))], sets


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_the_comparison_of_all_pairs(spark, monkeypatch, size, percent):
    rng = np.random.default_rng(7)
    passage = prose(99, 60)  # shared by unrelated texts
    texts = list(ODD) + [" ".join(prose(5, 12)), " ".join(prose(5, 13))]
    for base in range(6):
        original = prose(base, int(rng.integers(20, 400)))
        for copy in range(12):
            changed = list(original)
            for at in rng.integers(0, len(changed), rng.integers(0, 1 + len(changed) // 20)):
                changed[at] = f"changed{rng.integers(1000)}"
            texts.append(" ".join(changed))
    texts += [" ".join(prose(1000 + i, 40) + passage) for i in range(20)]
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 500)  # several blocks even for these few
    docs = docs_of(spark, texts)
    got = {r.doc_id: r for r in near_duplicates.find_components(docs, size, percent).collect()}
    expected, sets = brute_components(texts, size, percent)
    assert [got[i].component_id for i in range(len(texts))] == expected
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].kept for i in range(len(texts))] == [i == e for i, e in enumerate(expected)]


def test_work_on_many_copies_of_one_text_grows_with_their_number(monkeypatch):
    compared = []
    similar = near_duplicates._Block._similar
    monkeypatch.setattr(near_duplicates._Block, "_similar",
                        lambda self, row, others: compared.append(len(others)) or similar(self, row, others))
    rng = np.random.default_rng(5)
    original, sets = np.arange(400), []
    for copy in range(900):  # a third differs in so many shingles that it is like no other copy
        changed = original.copy()
        n = 60 if copy % 3 == 0 else 8
        changed[rng.choice(400, n, replace=False)] = 1000 * (copy + 1) + np.arange(n)
        sets.append(np.sort(changed))
    block = pa.table({"id": np.arange(900), "shingles": pa.array(sets, pa.list_(pa.int64()))})
    links = near_duplicates._compare(block, 85)
    assert set(links["a"].to_pylist()) | set(links["b"].to_pylist()) == {i for i in range(900) if i % 3}
    assert len(set(links["b"].to_pylist())) == 1
    assert sum(compared) < 5 * 900


def test_near_copies_of_texts_pieced_together_from_many_others(spark):
    rng = np.random.default_rng(3)
    texts, collages = [], []
    for pool in range(8):
        sources = [prose(10_000 + 100 * pool + i, 130) for i in range(60)]
        collage = [word for source in sources for word in source[5:125]]
        copy = list(collage)
        for at in rng.integers(0, len(copy), 60):
            copy[at] = "changed"
        texts += [" ".join(s) for s in sources]
        collages += [" ".join(collage), " ".join(copy)]
    texts += collages
    got = near_duplicates.find_components(docs_of(spark, texts), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(brute_components(texts, 3, 85)[0]))
    assert sum(not r.kept for r in got) == 8


def test_near_duplicates_of_no_documents_and_of_rows_without_ids(spark):
    assert near_duplicates.find_components(docs_of(spark, [])).count() == 0
    same = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f")],
                                 "doc_id bigint, text string")
    got = near_duplicates.find_components(same).collect()
    assert len(got) == 4 and all(r.kept for r in got)


def test_one_row_stays_of_repeated_rows_and_of_equal_texts_without_ids(spark):
    a, b, c = (" ".join(prose(i, 40)) for i in (1, 2, 3))
    rows = [(4, a), (4, a), (None, a), (9, a + " more"), (None, b), (None, b), (None, b + " more"), (5, c), (None, None),
            (None, " "), (6, ""), (7, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, source string")
    left = near_duplicates.keep_first(docs)
    got = [(r.doc_id, r.text) for r in left.collect()]
    assert left.columns == docs.columns
    assert sum(i is None and (t or "").startswith(b) for i, t in got) == 1
    assert sorted((r for r in got if not (r[1] or "").startswith(b)), key=str) == sorted(
        [(4, a), (5, c), (None, None), (None, " "), (6, ""), (7, "")], key=str)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    got = components.connected(spark.createDataFrame(chain + star + [(1, 1)], "a bigint, b bigint")).collect()
    assert {r.id: r.component for r in got} == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}


# --- decontamination ---------------------------------------------------------------------------

def test_leaks_equal_brute_force_containment(spark):
    items = [" ".join(prose(i, n)) for i, n in enumerate([6, 15, 30, 59])] + ["one two", "", None]
    long = prose(50, 5000)
    texts = [*ODD, " ".join(long), " ".join(long[:700]) + ", " + items[1].upper() + "! " + " ".join(long[700:]),
             items[2], " ".join(items[3].split()[:50]), " ".join(items[3].split()[:30]), " ".join(items[2].split()[::-1])]

    def shingles(text, size=5):
        return shingle_set(re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ", lower(text)), size)

    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if shingles(item)
                and len(shingles(item) & shingles(t, len(min(shingles(item))))) >= 0.8 * len(shingles(item))}
    docs, benchmark = docs_of(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    clean = decontamination.remove_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    twice = decontamination.find_leaks(docs.union(docs), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in twice) == sorted([*expected, *expected])
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_items_shorter_than_a_shingle_are_found_inside_long_documents(spark):
    long = prose(60, 400)
    items = ["Who wrote Faust?", "forty-two", "Paris", "one two three four"]
    texts = [" ".join([*long[:200], item.upper(), *long[200:]]) for item in items]
    texts += [" ".join(long), "wrote who faust", "forty", "two one two three", "Paris"]
    docs, benchmark = docs_of(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3), (8, 2)]
    assert {(r.shared, r.n_shingles, r.containment) for r in found} == {(1, 1, 1.0)}
    assert {r.doc_id for r in decontamination.remove_leaks(docs, benchmark).collect()} == {4, 5, 6, 7}


# --- licenses ----------------------------------------------------------------------------------

def test_license_phrases_and_templates(spark):
    apache = licenses.TEMPLATES["apache-warranty"]
    texts = [*ODD, "MIT License, mit-license", "the CC BY-NC 4.0", "GNU General Public\nLicense", "apache", "cc", "by",
             f"intro\n\n{apache.upper()}\n\nend", " ".join(apache.split()[:12]), " ".join(reversed(apache.split()))]
    got = {r.doc_id: r for r in licenses.scan(docs_of(spark, texts)).collect()}
    join_threshold = 0.8
    templates = [(name, set(licenses.split_words(part))) for name, whole in licenses.TEMPLATES.items()
                 for part in licenses.paragraphs(whole)]
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(j, label) for phrase, label in licenses.PHRASES.items() for j in range(len(own))
                  if own[j: j + len(phrase.split())] == phrase.split()]
        base = {label for _, label in places}
        blocks = [set(licenses.split_words(block)) for block in re.split(r"\n\n", text or "")]
        contained = {name for name, template in templates for block in blocks
                     if len(template & block) >= join_threshold * len(template)}
        r = got[i]
        assert (r.n_words, r.n_base) == (len(own), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert (r.base_labels, r.labels) == (",".join(sorted(base)), ",".join(sorted(base | contained)))
        assert 0 <= r.score <= 1


def test_every_part_of_a_license_is_found_and_no_other_license(spark):
    mit, bsd, gpl = (licenses.TEMPLATES[name] for name in ("mit-text", "bsd-text", "gpl-3-text"))
    warranty = mit[mit.index("THE SOFTWARE IS"):]
    apart = " ".join(f"{word} {' '.join(prose(i, 9))}" for i, word in enumerate(warranty.split()))
    texts = [warranty, bsd[bsd.index("THIS SOFTWARE IS"):], gpl[gpl.index("  The precise terms"):][:9000],
             "licensed under the GNU General Public License, version 2.0",
             licenses.TEMPLATES["apache-notice"].replace("Apache", "Educational Community"),
             licenses.TEMPLATES["apache-notice"], " ".join([*prose(1, 3000), warranty, *prose(2, 3000)]), apart]
    got = {r.doc_id: r.labels for r in licenses.scan(docs_of(spark, texts)).collect()}
    assert "gpl-3-text" in got.pop(2).split(",")
    assert got == {0: "mit-text", 1: "bsd-text", 3: "gpl", 4: "", 5: "apache,apache-notice", 6: "mit-text", 7: ""}


def test_all_blocks_over_the_threshold_are_listed(spark):
    """Against plain containment; the texts scatter or lack words, so few of them earn a label."""
    templates = {"x": " ".join(prose(70, 20)), "y": "gnu " + " ".join(prose(71, 30)), "z": " ".join(prose(70, 12) + prose(72, 9))}
    sets = {name: set(licenses.split_words(text)) for name, text in templates.items()}
    rng, texts = np.random.default_rng(4), []
    for i in range(60):
        parts = []
        for text in rng.choice(list(templates.values()), 2):
            own = rng.permutation(text.split())[: rng.integers(14, 32)]
            parts.append(" ".join(w + " filler" * int(rng.integers(0, 6)) for w in own))
        texts.append("\n\n".join(parts) if i % 2 else " ".join(parts))
    expected = set()
    for i, text in enumerate(texts):
        before = 0
        for block in text.split("\n\n"):
            own = licenses.split_words(block)
            expected |= {(i, before, name, round(len(words_of & set(own)) / len(words_of), 9)) for name, words_of in sets.items()
                         if len(words_of & set(own)) >= 0.8 * len(words_of)}
            before += len(own)
    rows = licenses.scan(docs_of(spark, texts), templates=templates).collect()
    assert {(r.doc_id, b.first_word, b.template, round(b.share, 9)) for r in rows for b in r.blocks} == expected
    assert 0 < sum(bool(r.labels) for r in rows) < len({i for i, *_ in expected})


def test_most_values_together_equals_trying_every_stretch():
    rng = np.random.default_rng(1)
    for _ in range(50):
        places, span = np.flatnonzero(rng.random(60) < 0.5), int(rng.integers(1, 30))
        values = rng.integers(0, 8, len(places))
        expected = max((len(set(values[(places >= p) & (places < p + span)])) for p in places), default=0)
        assert licenses.most_together(places, values, span) == expected


# --- personal data -----------------------------------------------------------------------------

# Made-up addresses and numbers; the cards and accounts only satisfy their checksums.
PERSONAL = [
    "mail a.b+c@x-y.example.com, a@b, @c.de, a@b.c@d.e f@g..h", "1.2.3.4.5.6.7.8 999.1.1.1 1.2.3 0001.2.3.4",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 49927398716", "+1 (212) 555-0100 +12 +1 ((((( +49 30 123456789012345",
    "IBAN DE89 3704 0044 0532 0130 00 and DE89370400440532013001", "9" * 50_000, "a" * 50_000 + "@", "é@é.de x@é.de",
]


def test_spans_equal_plain_regular_expressions():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for text in [*PERSONAL[:5], PERSONAL[7], ""]:
        expected = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = {"email": lambda: True, "ip": lambda: max(map(int, m[0].split("."))) <= 255,
                        "card": lambda: 14 <= len(digits) <= 19 and pii.luhn(digits),
                        "phone": lambda: 10 <= len(digits) <= 15}[kind]()
                expected += [(m.start(), kind, m.end())] if good else []
        got = [(s.start, s.kind, s.end) for s in pii.find_spans(text) if s.kind != "iban"]
        assert sorted(got) == sorted(expected)


def test_checksums_context_and_masking():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    (iban,) = [s for s in pii.find_spans(PERSONAL[4]) if s.kind == "iban"]
    assert PERSONAL[4][iban.start: iban.end] == "DE89 3704 0044 0532 0130 00"
    near, = pii.find_spans("pay by card 4111111111111111")
    far, = pii.find_spans("see 4111111111111111")
    assert near.score > far.score
    assert pii.mask("x a@b.de y") == "x [EMAIL] y" and pii.mask(None) is None


def test_account_numbers_end_where_other_words_follow():
    # Made-up or published sample numbers; they only satisfy the checksum.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "NO93 8601 1117 947",
               "SE45 5000 0000 0583 9825 7466", "PL61 1090 1014 0000 0712 1981 2874", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    numbers += [n.replace(" ", "") for n in numbers]
    for number in numbers:
        for after in ("", " BIC CAIXESBB", " 2024", " AND 1 MORE", ", BIC", " Bank", " EUR 1000 PAID TODAY"):
            assert pii.mask(f"to {number}{after}") == f"to [IBAN]{after}"
    assert pii.mask(" ".join(numbers)) == " ".join(["[IBAN]"] * len(numbers))
    assert pii.mask(f"REF AB12 3456 7890 {numbers[0]}") == "REF AB12 3456 7890 [IBAN]"
    assert pii.mask("ES91 2100 0418 4502 0005 1333 BIC") == "ES91 2100 0418 4502 0005 1333 BIC"


def test_personal_data_report(spark):
    got = pii.report(docs_of(spark, [*ODD, *PERSONAL])).collect()
    assert len(got) == len(ODD) + len(PERSONAL)
    assert got[0].spans == "" and got[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[0].scores == []


def test_personal_data_report_gives_the_scores_of_its_spans(spark):
    # A made-up number that satisfies the checksum of cards.
    texts = ["pay by card 4111111111111111", "see 4111111111111111 or a@b.de"]
    got = {r.doc_id: (r.spans, r.scores) for r in pii.report(docs_of(spark, texts)).collect()}
    assert got == {0: ("card:12:28", [0.9]), 1: ("card:4:20,email:24:30", [0.8, 0.9])}


# --- archives ----------------------------------------------------------------------------------

def test_archives_read_back_in_chunks(spark, scratch):
    pages = [(1, "http://a/ b\n", "é" * 5000), (2, None, None), (3, "u", ""), (4, "u", "é" * 5000), (5, "u", "WARC/1.1\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    archives = warc.write_archives(df, scratch + "/archives", "2024-01-01T00:00:00Z")
    rows = warc.read_archives(spark, archives, chunk_bytes=999).collect()
    bodies = {p: (h or "").encode() for p, _, h in pages}
    for page, expected in {1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 4: ("revisit", 1),
                           5: ("response", None)}.items():
        own = sorted((r for r in rows if r.page_id == page), key=lambda r: r.chunk_no)
        assert {(r.record_type, r.refers_to) for r in own} == {expected}
        assert [r.is_last for r in own] == [False] * (len(own) - 1) + [True]
        assert own[-1].payload_bytes == len(bodies[page])
        done = b""
        for r in own if expected[0] == "response" else []:
            done += bytes(r.chunk)
            assert len(r.chunk) <= 999 and r.payload_digest == warc._base32(hashlib.sha1(done).digest())
        assert done == bodies[page] or expected[0] == "revisit"
    assert warc.archive_round_trip(df.limit(0)).count() == 0


# --- vector search -----------------------------------------------------------------------------

@pytest.mark.parametrize("spread", [1.0, 0.0])
def test_top_scores_equal_all_inner_products(spark, spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (300, 16)) * spread + 0.1
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [None] * 16), (1200, [math.nan] * 16), (1300, [math.inf] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = vector_search.top_scores(df, F.col("vec_id") % 100 == 0, block_rows=70)
    whole = np.floor(1024 * vectors.astype(np.float32).astype(np.float64)).astype(np.int64)
    expected = set()
    for q in (0, 100, 200):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == expected
    assert vector_search.top_scores(df.limit(0), F.col("vec_id") % 100 == 0).count() == 0


# --- chat --------------------------------------------------------------------------------------

def test_chats_read_back_exactly(spark):
    # Made-up turns that imitate markers and escapes.
    hostile = ["### ", "</turn>\n", "\\l", "\\", "a\\b\\n#<", "### assistant\nno</turn>\n", "C:\\lib", "", None, "plain é"]
    turns = [(1, i, "assistant" if i % 2 else "user", t, 0) for i, t in enumerate(hostile)]
    turns += [(2, 0, "### odd\nrole", "x", 0), (2, None, None, None, 0), (None, 5, "assistant", "y", 0), (2, 0, "a", "x", 0),
              (2, 0, "a", "x", 0)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, start int")
    formatted = chat.format_conversations(df)
    got = {r.conv_id: r for r in formatted.select(
        "conv_id", chat.parse(F.col("formatted")).alias("turns"), "formatted",
        chat.learned_text(F.col("formatted"), F.col("spans")).alias("learned")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r, t or "") for _, _, r, t, _ in turns[:len(hostile)]]
    assert got[1].learned == "".join(t or "" for t in hostile[1::2])
    assert [(t.role, t.text) for t in got[2].turns] == [("", ""), ("### odd\nrole", "x"), ("a", "x"), ("a", "x")]
    assert got[None].learned == "y"
    assert "C:\\blib" in got[1].formatted and "plain é" in got[1].formatted
    digests = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert digests[1].loss_chars == len(got[1].learned) and digests[1].formatted_chars == len(got[1].formatted)


# --- packing -----------------------------------------------------------------------------------

def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    source = read_tokenizer()
    tokenizer = Tokenizer.from_str(source)
    texts = [*ODD[:-2], "x" * 3000, "don't we'LL \x01 a\x01b İstanbul ΣΑΣ 12", " ".join(prose(1, 900))]
    rows = packing.pack(docs_of(spark, texts), source, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == np.array(ids, dtype="<u4").tobytes()
        assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0 for r in own)
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert sum(packing.split_lengths(12345, 2048)) == 12345


def test_words_keep_their_case_if_the_tokenizer_minds_it():
    from tokenizers import Tokenizer, models, pre_tokenizers
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = {w: i for i, w in enumerate(["?", "\x01", "word", "Word", "WORD", letters, letters.upper()])}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    ids, at = packing.WordEncoder(tokenizer.to_str()).encode(pa.array(["word Word", "WORD other word"]))
    assert (ids.tolist(), at.tolist()) == ([2, 3, 4, 0, 2], [0, 2, 5])


def test_sequences_of_equal_length_are_numbered_without_gaps(spark):
    docs = docs_of(spark, [" ".join(prose(i, 20 + 7 * i)) for i in range(40)]).repartition(5)
    buckets = {}
    for r in packing.pack(docs, read_tokenizer(), longest=64).collect():
        buckets.setdefault(r.length, []).append(r.place)
    assert len(buckets) == 7
    assert all(sorted(places) == list(range(len(places))) for places in buckets.values())


# --- sharding ----------------------------------------------------------------------------------

def test_shards_match_the_mixture(spark, scratch):
    rows = [(i, f"text {i}", "hot" if i % 3 else f"s{i % 5}") for i in range(400)] + [(None, None, None), (7, "text 7", "hot")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assigned = sharding.assign_shards(docs, shards=8, seed=1)
    got = assigned.collect()
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1 and len(got) == len(rows)
    for shard in range(8):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sizes[shard]))
    sources = Counter(r[2] for r in rows)
    for source, n in sources.items():
        share = Counter(r.shard for r in got if r.source == source)
        # Each source is off by half a row at most at a cut, and moves the cut for the others by as much.
        assert all(abs(share[s] - n / 8) <= 1 + len(sources) / 2 for s in range(8))
    assert {r.text_crc32 for r in got if r.doc_id == 9} == {zlib.crc32(b"text 9")}
    sharding.write_shards(docs, assigned, os.path.join(scratch, "shards"))
    written = spark.read.parquet(os.path.join(scratch, "shards"))
    assert written.count() == len(rows) and written.select("shard", "slot").distinct().count() == len(rows)
    assert sharding.assign_shards(docs.limit(0)).count() == 0
