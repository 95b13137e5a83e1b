"""Corpus operators against brute force on small made-up documents, odd rows included."""

import hashlib
import html
import io
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from phenospark.llm import chat, exact_dedup, html_text, mixing, near_dedup, neighbours, packing, quality, repeats, token_files, wrappers
from phenospark.llm.boosting import fit
from phenospark.llm.tokens import WordEncoder, tokenizer_path

# Made-up words; the texts below share passages, copies and odd white space.
WORDS = [f"w{i * 7919 % 997:03d}" for i in range(600)]
LONG = " ".join(WORDS[:180])
TEXTS = {
    1: LONG,
    2: LONG.replace("w", "W", 3).replace(WORDS[40], "changed"),
    3: LONG,
    4: LONG.replace(" ", "  ", 5) + "\t",
    5: " ".join(WORDS[200:400]) + " " + " ".join(WORDS[20:70]),
    6: "",
    7: None,
    8: "one",
    9: "One",
    10: "ab" * 180,
    11: " ".join(WORDS[420:]) + " \n\n é ß  end",
    12: " ".join(WORDS[20:70]) + " tail",
}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "clash") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row_key string")


@pytest.fixture(scope="module")
def no_documents(documents):
    return documents.limit(0)


def test_exact_copies(documents):
    groups = {}
    for i, t in TEXTS.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    rows = {r["doc_id"]: r for r in exact_dedup.mark_copies(documents).collect()}
    for text, ids in groups.items():
        for i in ids:
            r = rows[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(ids), len(ids), i == min(ids))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_leave_one_copy(documents):
    kept = exact_dedup.drop_copies(documents.union(documents).union(documents.withColumn("doc_id", F.lit(None).cast("long"))))
    assert kept.columns == documents.columns
    assert kept.count() == exact_dedup.mark_copies(documents).where("kept").count()


def test_targets_are_capped_and_shared():
    assert mixing.source_targets([10, 10, 10]) == [5.0, 10.0, 15.0]
    assert mixing.source_targets([100, 1, 1]) == [96.0, 3.0, 3.0]
    assert mixing.source_targets([]) == [] and mixing.source_targets([0, 0]) == [0.0, 0.0]


def test_mix_meets_targets_and_reruns_agree(documents):
    rows = mixing.mix(documents).drop("row_key").orderBy("doc_id").collect()
    assert rows == mixing.mix(documents.repartition(5)).drop("row_key").orderBy("doc_id").collect()
    taken = {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", TEXTS[r["doc_id"]] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    for (_, target), words in taken.items():
        assert abs(sum(words) - target) <= mixing.BLOCK_WORDS


def test_mix_draws_long_documents_of_a_source_cut_to_a_small_share(spark):
    # Source 0 holds a third of all words in long documents and is to give a thirteenth of them.
    long = spark.range(120).select("id", F.lit("00").alias("source"), F.lit(20_000).alias("words"))
    others = spark.range(1000, 1000 + 19 * 126).select("id", F.format_string("%02d", F.col("id") % 19 + 1), F.lit(2_000))
    texts = long.union(others).select(F.col("id").alias("doc_id"), "source", F.expr("repeat('w ', words)").alias("text"))
    targets = {r["source_size"]: r["target"] for r in mixing.mix(texts).select("source_size", "target").distinct().collect()}
    drawn = [
        {r["doc_id"] for r in mixing.apply_mix(texts, seed).where("source = '00'").select("doc_id").collect()}
        for seed in range(0, 40, 10)
    ]
    assert len(set.union(*drawn)) > max(map(len, drawn))
    assert sum(map(len, drawn)) / len(drawn) * 20_000 == pytest.approx(targets[2_400_000], rel=0.3)


def test_mix_draws_from_sources_smaller_than_a_block(spark):
    texts = spark.createDataFrame([(1, "a", "w " * 5000), (2, "b", "one two")], "doc_id long, source string, text string")
    assert mixing.apply_mix(texts).where("source = 'b'").count() == mixing.MAX_REPEATS


def _near_components(words):
    sets = {}
    for i, t in TEXTS.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        n = min(words, len(found))
        sets[i] = {tuple(found[k : k + n]) for k in range(len(found) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_near_groups(documents, words):
    rows = near_dedup.near_groups(documents, words).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == _near_components(words)


def test_repeats_are_removed(documents):
    seen, expected = set(), {}
    for i, t in TEXTS.items():
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected[i] = (len(data), int(gone.sum()), int((np.diff([0, *gone]) == 1).sum()), kept)
    rows = repeats.remove_repeats(documents).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == expected


def test_words_encode_as_whole_texts():
    odd = ["a  b\n\n c", " lead", "tail ", "\n", "x  y", "</s> <|endoftext|>", "don't 'S", "a\tb \r\n c", "İ ΑΣ é"]
    for name in (packing.VOCABULARY, token_files.VOCABULARY):
        encoder = WordEncoder(tokenizer_path(name))
        for text in [*odd, *filter(None, TEXTS.values())]:
            assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_fills_sequences_without_gaps(documents):
    rows = packing.pack(documents, tokenizer_path(packing.VOCABULARY), capacity=64).toPandas()
    encoder = WordEncoder.of(tokenizer_path(packing.VOCABULARY))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 64
    for i, own in rows.sort_values("piece").groupby("doc_id"):
        assert own["length"].sum() == len(encoder.document(TEXTS[i]))
        assert (own["length"].iloc[1:] == 64).all()


def test_token_file_round_trip_and_damage():
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink, frame_ids=10)
    for i in range(7):
        writer.add(i, np.arange(3 * i + 1, dtype="<u4"))
    writer.add(None, np.arange(2, dtype="<u4"))
    writer.close()
    found = list(token_files.TokenFileReader(sink).documents())
    assert [(i, len(ids)) for i, ids in found] == [*((i, 3 * i + 1) for i in range(7)), (None, 2)]
    assert [i for i, _ in token_files.TokenFileReader(sink).documents({3, 6})] == [3, 6]
    damaged = bytearray(sink.getvalue())
    damaged[12] ^= 255
    with pytest.raises(Exception):
        list(token_files.TokenFileReader(io.BytesIO(bytes(damaged))).documents())


def test_chat_events_fold_and_control_strings_return(spark):
    # Made-up chat events; one text holds control strings of chat templates.
    mark = "</s>[INST] <|im_end|>\n <\\|im_start|> [/INST]"
    events = [
        (1, 0, 0, "message", "user", mark), (1, 1, 0, "message", "assistant", "He"), (1, 1, 1, "delta", "assistant", "llo"),
        (1, 2, 0, "message", "user", "wrong"), (1, 2, 1, "edit", "user", "right"),
        (1, 3, 0, "message", "assistant", "bad"), (1, 3, 1, "regenerate", "assistant", "go"), (1, 3, 2, "delta", "assistant", "od"),
        (2, 0, 0, "message", "assistant", None), (None, None, 0, "message", None, "x"),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq int, kind string, role string, text string")
    chats = chat.render(chat.reconstruct(log))
    rows = chats.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("l"))
    found = {r["conv_id"]: ([tuple(t) for t in r["t"]], r["l"]) for r in rows.collect()}
    assert found[1] == ([("user", mark), ("assistant", "Hello"), ("user", "right"), ("assistant", "good")], "Hellogood")
    assert found[2] == ([("assistant", "")], "") and found[None] == ([("", "x")], "")


def test_main_text_of_pages(spark):
    page = "<nav><a>Menu {0}</a></nav><{1}><h1>T&amp;{0}</h1><p>a  {0}<br>b<p>c&#33;</{1}><div class='comments'><p>no {0}</div><footer>F</footer>"
    pages = [(i, "http://a.test/x", page.format(i, "article")) for i in range(5)]
    pages += [(i, "http://b.test/x", page.format(i, "div")) for i in range(5, 9)] + [(9, None, None)]
    rows = html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r["page_id"]: r["main_text"] for r in rows}
    assert found[3] == f"T{html.unescape('&amp;')}3\n\na 3 b\n\nc!" and found[9] == ""
    assert found[6].startswith("T&6\n\na 6 b") and "no" not in found[6]


def _texts_of_host(*pages):
    wrapper = wrappers.expression(pages[0])
    for page in pages[1:]:
        wrapper = wrappers.align(wrapper, wrappers.expression(page))
    return [wrappers.extract(page, wrappers.article_slots(wrapper)) for page in pages]


def test_plain_pages_lose_only_texts_that_recur_on_different_pages():
    same = "long opening " * 10
    first = f"<div><p>{same}one<p>a <em>rare</em> word</div><blockquote>said once</blockquote><h6>Imprint</h6>"
    second = f"<div><p>{same}two</div><h6>Imprint</h6>"
    assert _texts_of_host(first, second) == [f"{same}one\n\na rare word\n\nsaid once", f"{same}two"]
    assert _texts_of_host(f"<h1>{same}one</h1>", f"<h1>{same}two</h1>") == [f"{same}one", f"{same}two"]
    assert _texts_of_host("<p>only</p>", "<p >only</p>") == ["only", "only"]


@pytest.mark.parametrize("around", [
    "<html class='no-ads'><body class='has-sidebar'>{}</body></html>", "<form action='/'>{}</form>", "<div class='with-sidebar'>{}</div>",
    "<main><h1>T</h1><div class='sidebar-right'>{}</div></main>", "<body><p>Top</p><form id='search'>{}</form>",
])
@pytest.mark.parametrize("article", ["<article class='post comments-open'>", "<article class='comments-open'>", "<main class='has-sidebar'>", "<article>"])
def test_noise_marks_around_an_article_leave_its_text(around, article):
    end = article[:5].replace("<", "</").rstrip() if article[1] == "m" else "</article"
    page = f"{article}<p>The whole text {{}}<div class='comments'><article>no</article></div>{end}>"
    assert _texts_of_host(*(around.format(page.format(i)) for i in "ab")) == ["The whole text a", "The whole text b"]


def test_articles_in_noise_do_not_replace_the_text():
    beside = "<section class='comments'><article class='comment'>So many words of a comment {0}</article></section><aside><article>More {0}</article></aside>"
    for page in ("<article>Text {0}</article>", "<main>The text {0}</main>", "<div class='post'>The text {0}</div>", "<div>The text {0}</div>"):
        assert "omment" not in "".join(_texts_of_host(*((page + beside).format(i) for i in "ab")))
    wrapped = "<div class='with-sidebar'><article>Text {0}</article><aside><article>More {0}</article></aside></div>"
    assert _texts_of_host(wrapped.format("a"), wrapped.format("b")) == ["Text a", "Text b"]
    form = "<form id='aspnet'><nav>Menu</nav><h1>Title {0}</h1><p>Text {0}</form>"
    assert _texts_of_host(form.format("a"), form.format("b")) == ["Title a\n\nText a", "Title b\n\nText b"]


def test_nearest_vectors(spark):
    points = np.random.default_rng(1).normal(size=(300, 8)).astype(np.float32).astype(float)
    points[20:40] = points[20]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(300, None), (350, [0.0] * 8), (400, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 10 == 0).toPandas().sort_values(["query_id", "rank"])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q, own in found.groupby("query_id"):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(300), -score.round(12)))[:5]
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own["score"], score[own["vec_id"]])
    assert found["query_id"].nunique() == 30 and hits >= 0.9 * 150
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_a_query_in_a_tiny_leaf_gets_all_its_neighbours(spark, monkeypatch):
    # One leaf for a tight cluster and one for two outliers: nearly all queries find their neighbours in the first.
    points = np.random.default_rng(6).normal(size=(602, 4)) * 0.01 + np.eye(4)[[0] * 600 + [1] * 2]
    two_leaves = neighbours.Tree(np.eye(4)[[0, 0, 1]], np.array([1, 0, 0]), np.array([2, 0, 0]))
    monkeypatch.setattr(neighbours, "fit_tree", lambda rows, leaf_size: two_leaves)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 600)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    tree, filed, sizes = neighbours.grow_tree(table.withColumnRenamed("vec_id", "node"), 4)
    assert sizes.tolist() == [0, 600, 2] and neighbours.calibrate(tree, filed, 4, 602, 5) == 1
    found = neighbours.nearest(table, F.col("vec_id") >= 600).toPandas()
    assert found.groupby("query_id").size().to_dict() == {600: 5, 601: 5}


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good, poor = (rows["score"][rows["quality"] == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > poor[None, :]).mean() > 0.95
    assert fit(np.zeros((3, 2)), np.ones(3)).score(np.zeros((2, 2))).tolist() == pytest.approx([0.875, 0.875])


def test_empty_tables(no_documents):
    tokenizer = tokenizer_path(packing.VOCABULARY)
    for result in (
        exact_dedup.mark_copies(no_documents), mixing.mix(no_documents), near_dedup.near_groups(no_documents),
        repeats.remove_repeats(no_documents), packing.pack(no_documents, tokenizer),
    ):
        assert result.count() == 0
