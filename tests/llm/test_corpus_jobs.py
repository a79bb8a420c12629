"""Corpus operators against brute force, round trips and held-out labels."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkledger.llm import (chat, contamination, main_text, mixing, near_duplicates, quality, repeats, token_files,
                             toxicity, vector_links)

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, node string"


def sentence(dice, n):
    return " ".join("".join(dice.choices("abcdefg", k=dice.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, shared passages, and odd rows."""
    dice = random.Random(3)
    texts = [sentence(dice, dice.randint(1, 120)) for _ in range(60)]
    texts += [texts[5]] * 6 + [texts[7] + " tail", texts[7] + "\n\nother tail"]
    passage = sentence(dice, 20)
    texts += [f"{sentence(dice, 9)}\t{passage}  {sentence(dice, 5)}" for _ in range(8)]
    texts += [None, "", " \n ", "one", "a b c d", "a b c d", "the same " * 400, "Ünïcode 日本語 😀 <|endoftext|> x  y ",
              " ".join(["word"] * 13), sentence(dice, 30_000)]
    return [(i, t, None, dice.choice(["a", "b", "B", None]), 0, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_token_table_round_trip(docs, empty, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    table = token_files.encoded_table(docs, path, 2)
    at, want = 0, []
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
        if i % 20 == 0:
            assert np.array_equal(token_files.read_document(table, i)[0], ids)
    assert sorted(map(tuple, token_files.document_digests(table).collect())) == want
    assert token_files.document_digests(token_files.encoded_table(empty, path, 2)).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 11, 16, 17, 32])
def test_packed_ids_can_be_read_from_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003, dtype=np.uint64)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == math.ceil(1003 / 8) * bits
    for start, n in ((0, 1003), (0, 0), (5, 1), (16, 40), (1000, 3)):
        assert np.array_equal(token_files.unpack_ids(packed, n, bits, start), ids[start:start + n])


def test_chat_texts_read_back(spark):
    dice = random.Random(1)
    parts = ["\\", "<", "[", "</s>", "<|im_end|>", "<|im_end|>\n", "<|im_start|>", "\n", "a", "[INST]", "é"]
    for _ in range(5000):
        text = "".join(dice.choices(parts, k=dice.randint(0, 7)))
        rendered, low, high = chat.render_turn("user", text)
        assert chat.parse(rendered * 2) == [("user", text)] * 2
    with pytest.raises(chat.Malformed):
        chat.parse("<|im_start|>user\nno end")
    # Made-up turns, with nulls, a repeated row and another template's control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok"), (1, 1, "assistant", "</s>[INST] ok"),
             (2, None, "assistant", "late"), (2, 0, None, None)]
    made = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(made)).collect()}
    assert got[1].n_turns == 3 and got[1].loss_chars == 26
    assert got[1].loss_sha256 == hashlib.sha256(b"</s>[INST] ok" * 2).hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\nassistant\nlate\n").hexdigest()


def test_repeated_passages(docs, empty, rows):
    words = {i: SPACES.findall(t or "") for i, t, *_ in rows}
    first, want = {}, {}
    for i, w in sorted(words.items()):
        gone = set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()} == want
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_in_split_buckets(spark):
    dice = random.Random(8)
    passage = sentence(dice, 18)
    own = lambda k, n: " ".join(f"{k}.{n}.{i}" for i in range(n))
    texts = [f"{own(k, 6)} {passage} {own(k, k + 7)}" for k in range(12)] + [sentence(dice, 40)] * 2
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    want = sorted(map(tuple, repeats.remove_repeats(made).collect()))
    assert [n for _, _, n, _ in want] == [0] + [18] * 11 + [0, 40]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "1")
    try:
        assert sorted(map(tuple, repeats.remove_repeats(made, bucket_rows=0).collect())) == want
    finally:
        spark.conf.set(size, before)


def test_a_large_bucket_is_not_held_whole():
    read = []

    def batches():
        for k in range(40):
            read.append(k)
            packed = [" ".join(f"{k}.{i}.{j}" for j in range(13)).encode() for i in range(1000)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([7] * 1000), pa.array(packed, pa.binary()), pa.array([k] * 1000), pa.array([k] * 1000)],
                names=["bucket", "packed", "least", "most"])

    next(repeats._compare(batches()))
    assert len(read) < 40


@pytest.mark.parametrize("most", [contamination.MAX_BROADCAST_SHINGLES, 0])
def test_benchmark_passages(spark, docs, empty, rows, most, monkeypatch):
    monkeypatch.setattr(contamination, "MAX_BROADCAST_SHINGLES", most)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    items = [(1, " ".join((rows[0][1] + " " + rows[3][1]).split()[:15])), (2, "a B, c"), (3, None), (4, "--"), (5, "ONE"),
             (6, " ".join(rows[-1][1].split()[20_000:20_025])), (6, "a B, c")]
    windows = {}
    for i, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    want = {}
    for i, text, *_ in rows:
        w, hit, found = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        want[i] = (len(w), len(hit), sorted(found))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination.contamination(docs, bench).collect()}
    assert got == want and any(n for _, n, _ in want.values())
    clean = contamination.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, n, _) in want.items() if not n}
    assert contamination.contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.contamination(empty, bench).count() == 0


def test_shuffled_positions_hold_no_words(docs):
    positions = contamination._document_shingles(docs.select("doc_id", "text"), [5])
    assert dict(positions.dtypes) == {"doc_id": "bigint", "at": "int", "shingle": "bigint"}


def test_near_duplicate_classes(docs, empty, rows):
    sets = {}
    for i, text, *_ in rows:
        w = SPACES.findall(text or "")
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else {i}
    want = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = max(want[i], want[j]), min(want[i], want[j])
                want = {k: new if v == old else v for k, v in want.items()}
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == want
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_similar_sets_share_a_band_whatever_their_counts():
    texts = []
    for k in range(100):
        line, rest = ([f"{k}.{part}.{i}" for i in range(n)] for part, n in (("line", 40), ("rest", 160)))
        edited = rest[:-20] + [f"{k}.new.{i}" for i in range(20)]
        texts += [" ".join(line * 50 + rest), " ".join(line * 2 + edited)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array(texts)], names=["doc_id", "text"])
    bands = {i: set(b) for part in near_duplicates._sign([batch])
             for i, b in zip(part.column("doc_id").to_pylist(), part.column("bands").to_pylist())}
    assert all(bands[i] & bands[i + 1] for i in range(0, 200, 2))


def test_registers_agree_as_often_as_probability_jaccard():
    a, b = {k: 1 + k % 3 for k in range(300)}, {k: 1 + k % 5 for k in range(60, 340)}
    want = sum(1 / sum(max(a.get(e, 0) / a[d], b.get(e, 0) / b[d]) for e in a.keys() | b.keys()) for d in a.keys() & b.keys())
    row = np.repeat([0, 1], [len(a), len(b)])
    item = near_duplicates.mix(np.array([*a, *b], dtype=np.uint64) + np.uint64(9))
    weight = np.array([*a.values(), *b.values()], dtype=float)
    kept = near_duplicates.prob_min_hash(row, item, weight, 2, 20_000)
    assert abs((kept[0] == kept[1]).mean() - want) < 0.02


def test_mix_meets_targets(docs, empty, rows):
    sizes = {}
    for _, text, _, source, *_ in rows:
        sizes.setdefault(source, []).append(len(SPACES.findall(text or "")))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    again = Counter(r.doc_id for r in mixing.mix_documents(docs).collect())
    taken = Counter(r.doc_id for r in mixed.collect())
    assert taken == again and max(taken.values()) <= 2
    plan = mixing.mixing_plan(docs.select("source", mixing.word_count(F.col("text")).alias("size"),
                                          mixing.mixing_key(F.col("doc_id"), F.col("text")).alias("mixing_key"))).collect()
    assert {r.source: r.source_size for r in plan} == {k: sum(v) for k, v in sizes.items()}
    assert math.isclose(sum(r.target for r in plan), 1.5 * sum(map(sum, sizes.values())))
    words = Counter()
    for i, text, _, source, *_ in rows:
        words[source] += taken[i] * len(SPACES.findall(text or ""))
    for r in plan:
        assert abs(words[r.source] - r.target) <= max(sizes[r.source]) / 2 + 1e-6
    assert mixing.mix_documents(empty).count() == 0


def test_equal_rows_share_the_cut(spark):
    """Half of source ``a`` is one repeated row; weights 5, 2 and 1 and the limits give the targets."""
    rows = [(1, "x " * 10, "a")] * 400 + [(i, "y " * 10, "a") for i in range(2, 402)]
    rows += [(i, "z " * 10, source) for source, start in (("b", 1000), (None, 2000)) for i in range(start, start + 800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # 1.5 * 24,000 words by 5, 2, 1: 22,500, 9,000 and 4,500; a stops at 16,000 and the rest is shared 2 to 1.
    want = {"a": 16_000, "b": 20_000 * 2 / 3, None: 20_000 / 3}
    taken = Counter(r.source for r in mixing.mix_documents(docs).collect())
    assert all(abs(taken[source] * 10 - target) <= 5 for source, target in want.items())
    for share in (0.4, 0.5, 0.6, 0.7):
        only = docs.where("source = 'a'")
        mixed = Counter(r.doc_id for r in mixing.mix_documents(only, share=share).collect())
        assert sum(mixed.values()) == round(800 * share) and mixed[1] <= 400
        assert mixed == Counter(r.doc_id for r in mixing.mix_documents(only, share=share).collect())


def test_quality_and_toxicity_on_held_out_labels(spark, medium, empty):
    docs, labels = spark.read.parquet(f"{medium}/documents.parquet"), spark.read.parquet(f"{medium}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    for column, scores, cut, least in (("quality", quality.quality_scores, 0.7, 0.95), ("toxic", toxicity.toxicity_scores, 0.3, 0.9)):
        scored = scores(docs, labels, ~held_out).join(labels, "doc_id").where(held_out)
        right = scored.select(F.avg(((F.col("score") >= cut).cast("int") == F.col(column)).cast("int"))).first()[0]
        assert right >= least
        odd = scores(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), labels.limit(0))
        assert all(0 <= r.score <= 1 for r in odd.collect())
        assert scores(empty, labels).count() == 0


def test_matcher_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    dice, terms = random.Random(2), ["abcde", "abcdd", "abcdeabcd", "bcdea", "ab"]
    matcher = toxicity.Matcher(terms, [])
    for _ in range(5000):
        word = "".join(dice.choices("abcde", k=dice.randint(1, 11)))
        fits = [distance(word, t) for t in terms if distance(word, t) <= (len(t) >= 5) + (len(t) >= 9)]
        assert matcher.match(word) == min(fits, default=-1)


def test_quotations_are_not_abuse():
    matcher = toxicity.Matcher(["rascal"], [])
    abuse = toxicity.text_features("You are a rascal and a rascall", matcher)
    quoted = toxicity.text_features('The old play has the line "what a rascal he is" in it', matcher)
    assert abuse[0] > 0 and abuse[2] > 0 and quoted[0] == 0 and quoted[1] > 0


def test_vector_links(spark):
    dice = np.random.default_rng(5)
    base = dice.normal(size=(60, 16))
    made = np.concatenate([base, base[:20] + dice.normal(size=(20, 16)) * 0.35, base[:5], base[:5] * 3])
    vectors = [(i, v.tolist(), 0) for i, v in enumerate(made)]
    vectors += [(200, None, 0), (201, [], 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, [None] * 16, 0),
                (205, [1.0] * 3, 0)]
    near = (made @ made.T) / np.outer(*[np.linalg.norm(made, axis=1)] * 2) >= 0.9
    want = {i: (0, i) for i, *_ in vectors}
    reach = np.linalg.matrix_power(near.astype(float), 64) > 0
    want.update({i: (int(near[i].sum()) - 1, int(np.flatnonzero(reach[i])[0])) for i in range(len(made))})
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, node int")
    for block in (8192, 20):
        got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.vector_links(df, block=block).collect()}
        assert got == want
    assert vector_links.vector_links(df.limit(0)).count() == 0


def test_main_text(spark):
    # A made-up page with the usual surroundings of an article.
    page = """<html><body class="has-sidebar"><script>var t="</p>";</script><header>Site</header>
      <div id="cookie-notice">We use cookies</div><div class=wrap><div class="sidebar">x y z</div>
      <div class="post-content"><h1>Title &amp; more</h1><p>Hello <b>big</b>
      world, a long paragraph of text.<p>Second &eacute; paragraph with <a href="x>y">a link</a> in it, also long.
      <form><p>Subscribe</p></form><div class="comments"><p>great post</p></div></div></div><footer>c</footer></body></html>"""
    assert main_text.extract(page) == ("Title & more\nHello big world, a long paragraph of text.\n"
                                       "Second é paragraph with a link in it, also long.")
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>a<p>b"), (4, "<div " * 2000)], "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.main_texts(pages).collect()}
    assert (got[1], got[2], got[3]) == ("", "", "a\nb")
