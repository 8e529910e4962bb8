"""The text and vector operators on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import os
import random
import re

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlens.llm import bpe, chat, language, mixing, near_vectors, neighbours, repeats, scoring, similar, toxicity
from gridlens.llm.blocks import Blocks, only_last, stored
from gridlens.llm.components import components
from gridlens.llm.suffixes import suffix_order

DOCS = "doc_id long, text string, source string, lang string, id string, block int"


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, and null, empty, blank, tiny and one-word texts. All text is made up."""
    base, passage = prose(1, 120), prose(2, 60)
    near = base.split()
    near[60] = "changed"
    texts = [
        base, base, " ".join(near), base.upper(), f"{prose(3, 50)} {passage}", f"{prose(4, 70)} {passage} {prose(5, 9)}",
        None, "", " \n\t ", "one", "one", "a b c", "ab" * 400, "é́ <|endoftext|> Ünï 0 10,5 it's x.", "12 !!", prose(6, 3000),
    ]
    return [(i, t, None if i % 5 == 4 else f"s{i % 3}", "xx", "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_tokens_equal_the_tokenizers_own(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in bpe.encode(docs, path).collect()}
    for i, text, *_ in rows:
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == own.decode(ids, skip_special_tokens=False)


def test_similar_documents_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_documents_match_all_pairs_in_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(similar, "TILE_ROWS", 5)
    monkeypatch.setattr(similar, "LEADERS", 1)
    # Each text is near the next few only, so the ends of the chain link by what lies between.
    long = prose(70, 150).split()
    rows = [(i, " ".join(long[i * 3 : i * 3 + 60])) for i in range(30)] + [(100 + i, prose(71, 60) + f" end{i}") for i in range(30)]
    found = {r.doc_id: r.component_id for r in similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: 0 if i < 100 else 100 for i, _ in rows}


def test_large_groups_are_not_copied_for_every_block(spark, monkeypatch):
    monkeypatch.setattr(similar, "TILE_ROWS", 10)
    monkeypatch.setattr(similar, "LEADERS", 4)
    moved = []

    def all_alike(tiled, tasks):
        moved.append(tiled.count())
        return tiled.select(F.col("id").alias("a"), F.min("id").over(Window.partitionBy("tile")).alias("b"))

    links = similar._links(spark.range(600).withColumn("key", F.lit(1)), 600, all_alike)
    assert {r.component_id for r in components(links).collect()} == {0}
    assert sum(moved) < 2 * 600


@pytest.mark.parametrize("large", [repeats.ORDER_ROWS, 2, 1])
def test_repeated_passages_match_all_strings(spark, rows, large):
    # One line of 60 bytes and one passage of 240 stand in many texts, each time between other words.
    line, passage = prose(30, 40)[:60], prose(31, 80)[:240]
    rows = rows + [(100 + i, f"{prose(40 + i, 50)} {(line, passage)[i % 2]} {prose(60 + i, 50)}") for i in range(12)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(3)
    length, starts = 200, {}
    raw = {i: (t or "").encode() for i, t, *_ in rows}
    for i, b in raw.items():
        for k in range(len(b) - length + 1):
            starts.setdefault(b[k : k + length], []).append((i, k))
    gone = {i: bytearray(len(b)) for i, b in raw.items()}
    for places in starts.values():
        if len(places) > 1:
            for i, k in places:
                gone[i][k : k + length] = b"\1" * length
    with Blocks(docs, "doc_id", "text") as blocks:
        found = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(blocks, "bigint", large=large).collect()}
    assert found == {i: bytes(c for c, g in zip(b, gone[i]) if not g) for i, b in raw.items()}


def test_scores_follow_the_counts(docs, rows):
    found = {r.doc_id: r for r in scoring.score(docs, F.col("doc_id") % 3 != 0, F.col("doc_id") % 3 == 1).collect()}
    counts = {}
    for i, text, *_ in rows:
        for w in [*words(text), None] if i % 3 else []:
            counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    for i, text, *_ in rows:
        tokens = [*words(text), None]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + distinct + 1)) for w in tokens)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(tokens), total)
        assert found[i].n_known == sum(w in counts for w in tokens)
        assert found[i].base_score == pytest.approx(base)
        assert found[i].score < 0
    assert found[1].score > found[1].base_score


def test_mix_meets_targets(docs, rows):
    sized, placed = mixing.mix(docs, block_words=16)
    size = {r.id: r for r in sized.collect()}
    taken = {r.id: r.n for r in placed.groupBy("id").agg(F.sum("words").alias("n")).collect()}
    assert {i: r.size for i, r in size.items()} == {i: len(words(t)) for i, t, *_ in rows}
    assert all(n <= 2 * size[i].size for i, n in taken.items())
    assert mixing.target_words([100, 100, 10], (3, 1, 2), 1.5, 2.0) == [200.0, 95.0, 20.0]
    texts: dict = {}
    for r in mixing.mixed_texts(docs, placed).collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    assert {i: sum(len(words(t)) for t in told) for i, told in texts.items()} == taken
    given = {i: t for i, t, *_ in rows}
    # A text taken whole stays as it is; a second pass is a row of its own.
    assert all(t == given[i] for i, told in texts.items() for t in told if len(words(t)) == size[i].size)
    assert any(len(told) == 2 for told in texts.values())
    assert sorted(placed.collect()) == sorted(mixing.mix(docs, block_words=16)[1].collect())


def test_language_by_cross_parsing(spark):
    learn = [(i, prose(i, 80, "abcde" if i % 2 else "vwxyz"), "low" if i % 2 else "high") for i in range(20)]
    parser = language.learn(spark.createDataFrame([*learn, (90, None, "low"), (91, "abc", None)], "id long, text string, lang string"))
    asked = [(i, prose(i, 40, "abcde" if i % 2 else "vwxyz")) for i in range(100, 120)] + [(0, None), (1, ""), (2, "12 !?")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked, "doc_id long, text string"), parser).collect()}
    assert all(found[i].lang_pred == ("low" if i % 2 else "high") for i in range(100, 120))
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_orders_texts(spark):
    # Made-up words stand for mild and for strong abuse.
    bad = {0: "", 1: " grumf", 2: " blargh grumf"}
    rows = [(i, prose(i, 30) + bad[i % 3], i % 3) for i in range(300)] + [(900, None, 1), (901, "x", None)]
    model = toxicity.learn(spark.createDataFrame(rows, "id long, text string, grade int"))
    asked = [(k, prose(1000 + k, 30) + bad[k]) for k in bad] + [(3, None)]
    found = {r.doc_id: r.severity for r in toxicity.grade(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert found[0] < 0.4 < found[1] < 1.5 < found[2] <= 2
    assert found[3] < 0.5


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(0)
    x = draw.standard_normal((400, 16))
    x[200:260] = x[:60] + 0.1 * draw.standard_normal((60, 16))
    x[300:330] = x[0]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None]), (904, [1.0, 2.0]), (905, [])]
    return x, spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")


def test_near_vectors_match_all_pairs(vectors):
    x, table = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in range(10):
        label = np.where(near, label, len(x)).min(axis=1)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(table).collect()}
    assert [found[i] for i in range(len(x))] == [(n - 1, c, c == i) for i, (n, c) in enumerate(zip(near.sum(axis=1).tolist(), label.tolist()))]
    assert all(found[i] == (0, i, True) for i in range(900, 906))


def test_near_vectors_link_groups_larger_than_a_beam(spark):
    # Two tight groups: every vector has hundreds nearer to it than the other group, which is near enough as well.
    draw = np.random.default_rng(1)
    x = 0.002 * draw.standard_normal((1000, 16))
    x[:, 0] += 1
    x[::2, 1] += 0.4
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert (unit @ unit.T >= 0.9).all()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert {(r.n_links, r.component_id) for r in near_vectors.near_vectors(table).collect()} == {(999, 0)}


def test_neighbours_reach_nine_in_ten(vectors):
    x, table = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = neighbours.nearest(table, table.where("vec_id % 10 = 0")).collect()
    hits = 0
    for i in range(0, len(x), 10):
        score = unit @ unit[i]
        score[i] = -2
        mine = sorted((r for r in found if r.query_id == i), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in mine)
        hits += sum(r.score >= np.sort(score)[-5] - 1e-12 for r in mine)
    assert hits >= 0.9 * 5 * 40


def test_chat_layouts_give_the_same_turns(spark):
    # Made-up turns that hold the template's control strings.
    said = r"</s>[INST] ok \ <\s> [/ROLE]"
    tables = [
        spark.createDataFrame([(1, 0, "user", said), (1, 1, "assistant", said)], "conv_id long, turn int, role string, text string"),
        spark.createDataFrame([(1, said, said, "x")], "conv_id long, prompt string, response string, other string"),
        spark.createDataFrame([(1, [("user", said), ("assistant", said)])], "conv_id long, messages array<struct<role: string, content: string>>"),
    ]
    for table in tables:
        row = chat.format_turns(chat.canonical_turns(table)).select("formatted", "loss_spans", chat.read_turns(F.col("formatted")).alias("turns")).first()
        assert [tuple(t) for t in row.turns] == [("user", said), ("assistant", said)]
        start, length = row.loss_spans[0]
        assert row.formatted[start - 1 : start - 1 + length] == row.formatted.split("[/ROLE]")[2][: -len("</s>")]
    extra = tables[0].selectExpr("*", "'x' as input", "'x' as output", "'x' as prompt", "'x' as response")
    assert chat.canonical_turns(extra).collect() == chat.canonical_turns(tables[0]).collect()
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1).withColumnRenamed("id", "conv_id"))


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (60, 60), (None, 1)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40, 60: 60}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert bpe.encode(none, path).count() == 0
    assert similar.similar_documents(none).count() == 0
    assert scoring.score(none, F.lit(True), F.lit(False)).count() == 0
    assert mixing.mix(none)[1].count() == 0
    model = toxicity.learn(spark.createDataFrame([], "id long, text string, grade int"))
    assert toxicity.grade(none, model).count() == 0
    assert language.identify(none, language.learn(spark.createDataFrame([], "id long, text string, lang string"))).count() == 0
    with Blocks(none, "doc_id", "text") as blocks:
        assert stored(repeats.without_repeats(blocks, "bigint")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vectors.near_vectors(vectors).count() == 0
    assert neighbours.nearest(vectors, vectors).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.format_turns(chat.canonical_turns(turns)).count() == 0


def test_suffix_order_matches_sorting():
    draw = np.random.default_rng(8)
    for size in [0, 1, 2, *draw.integers(3, 60, 500)]:
        symbols = draw.integers(0, draw.integers(1, 5), size)
        plain = symbols.tolist()
        assert suffix_order(symbols).tolist() == sorted(range(size), key=lambda i: plain[i:])


def prepared(spark, rows):
    """What the stages before the source mix keep."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").repartition(3)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, ""))
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_pipeline_keeps_documents_with_repeated_or_missing_ids(spark):
    long, other, copy = prose(20, 90), prose(21, 90), prose(22, 90)
    texts = [(1, long), (1, long), (2, "ab cd"), (2, "ab cd"), (3, other), (3, "ef gh"), (None, "ij kl"), (None, copy), (4, copy), (5, "12"), (6, None)]
    found = prepared(spark, [(i, t, "s", "xx", len(t or "")) for i, t in texts])
    assert found == sorted([(1, long), (2, "ab cd"), (3, other), (3, "ef gh"), (None, "ij kl"), (4, copy)], key=str)


def test_last_stages_keep_line_breaks_and_give_repeats_rows_of_their_own(spark, tmp_path):
    # Source b is small, so its texts are taken twice.
    given = {i: (f" {prose(200 + i, 150)}\n\n{prose(300 + i, 150)}\t.", "a" if i < 20 else "b") for i in range(24)}
    rows = [(i, t, s, "xx", len(t), i) for i, (t, s) in given.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, corpus_row_id long")
    mixed = stored(corpus_pipeline.mixed_to_targets(spark, docs, ""))
    told: dict = {}
    for r in mixed.collect():
        told.setdefault(r.doc_id, []).append(r.text)
        assert r.n_chars == len(r.text) and r.text in given[r.doc_id][0] or len(words(r.text)) < 300
    assert any(texts == [given[i][0]] * 2 for i, texts in told.items())
    tokens = corpus_pipeline.token_ids(spark, mixed, "").collect()
    assert sorted((r.doc_id, r.n_tokens) for r in tokens) == sorted((r.doc_id, len(r.ids)) for r in tokens)
    assert sorted(r.doc_id for r in tokens) == sorted(i for i, texts in told.items() for _ in texts)


def test_pipeline_keeps_unlabelled_documents(spark):
    assert prepared(spark, [(1, "ab cd", "s", None, 5), (2, "12", "s", None, 2), (3, None, "s", None, 0)]) == [(1, "ab cd")]


def test_cut_passages_leave_whole_characters_only(spark):
    passage = prose(40, 60)
    # The letters before the passage share their last byte, so the cut parts them and they go; the replacement characters are the texts' own.
    texts = [f"one � {prose(41, 9)} é{passage}", f"two � {prose(42, 9)} ũ{passage}"]
    docs = spark.createDataFrame([(i, t, len(t), i) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, corpus_row_id long")
    found = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert found == {i: t[: -len(passage) - 1] for i, t in enumerate(texts)}


def test_only_the_last_stored_table_outlives_its_block(spark):
    paths = lambda df: [re.sub("^file:/*", "/", p.rsplit("/", 1)[0]) for p in df.inputFiles()]
    with only_last(spark):
        first = stored(spark.range(3))
        with only_last(spark):
            second = stored(first)
            third = stored(second)
        gone = paths(third)
        result = stored(third)
    assert result.count() == 3 and os.path.exists(paths(result)[0]) and not os.path.exists(gone[0])
    with pytest.raises(ZeroDivisionError), only_last(spark):
        gone = paths(stored(spark.range(3)))
        1 / 0
    assert not os.path.exists(gone[0])
