"""Corpus operators against brute-force versions, round trips and odd rows; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from candleworks.llm import chat, decontamination, exact_dedup, language, line_dedup, near_dedup, packing, toxicity, warc, wavelet
from candleworks.llm.text_bytes import text_slices
from candleworks.llm.token_ids import TextEncoder
from candleworks.session import new_run_dir

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty kiosk lunar maple north ocean pearl quartz river stone tower".split()


def some_text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "one", " \n ", "ünï cödé, it's-ok  x\t\ny", "x" * 30_000, some_text(1, 5000), *(some_text(k, 40) for k in range(20)), some_text(3, 40), some_text(3, 40)]
    rows = [(i, t, "hot" if i % 3 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").repartition(3)


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 50, 3000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(ids, 6)
    assert (matrix.decode() == ids).all()
    for token in (0, 7, 49, 63):
        places = np.flatnonzero(ids == token)
        assert matrix.rank(token) == len(places)
        assert matrix.rank(token, 1234) == (places < 1234).sum()
        assert [matrix.select(token, k) for k in range(0, len(places), 9)] == places[::9].tolist()
    assert [matrix.access(k) for k in range(0, 3000, 97)] == ids[::97].tolist()


def test_corpus_round_trip(spark, docs, tokenizers_dir):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    path = new_run_dir(spark, "test_corpus")
    wavelet.write_corpus(docs, path, file, block_tokens=500)
    got = {r.doc_id: r for r in wavelet.read_documents(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert got[row.doc_id].start == start and np.frombuffer(got[row.doc_id].ids, "<u4").tolist() == ids
        start += len(ids)
    assert wavelet.count_token(spark, path, 2).first().n == wavelet.find_token(spark, path, 2).count() == docs.count()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_whole_texts(tokenizers_dir, name):
    parts = ["é", "É", "ß", "À", "ÿ", "×", "÷", "|", "'s", "a", "Zq", "中", "Я", "e\u0301", "<|endoftext|>", ".", "7", "İ", "Ġ", "’", "\x85", " ", " ", "  ", "\n"]
    draw = random.Random(3)
    texts = ["", None, *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000))]
    whole = Tokenizer.from_file(os.path.join(tokenizers_dir, name))
    with open(os.path.join(tokenizers_dir, name), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    first, data, offsets = next(text_slices(pa.array(texts)))
    ids, bounds = encoder.encode(data, offsets, 1)
    assert first == 0 and len(bounds) == len(texts) + 1
    for k, text in enumerate(texts):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1], text


def test_packing_places_every_token_once_by_share(docs, tokenizers_dir):
    pieces = packing.pack(docs, os.path.join(tokenizers_dir, "word_bpe_49k.json"), window=256, quantum=32).collect()
    by_doc, by_window, of_source = {}, {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append((p.start, p.length, p.doc_tokens))
        by_window.setdefault(p.sequence_id, []).append((p.offset, p.length))
        of_source.setdefault(p.source, []).append((p.sequence_id, p.length))
    for parts in by_doc.values():
        assert [s for s, _, _ in sorted(parts)] == np.cumsum([0, *(n for _, n, _ in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n, _ in parts) == parts[0][2]
    for k, parts in by_window.items():
        assert [s for s, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) == 256 or k == max(by_window)
    total = sum(p.length for p in pieces)
    for parts in of_source.values():
        share = sum(n for _, n in parts) / total
        for upto in range(max(by_window)):
            served = sum(n for k, n in parts if k <= upto)
            assert abs(served - share * 256 * (upto + 1)) <= 2 * 32 + 1


def test_empty_tables(spark, docs, tokenizers_dir):
    none = docs.where("doc_id < 0")
    assert packing.pack(none, os.path.join(tokenizers_dir, "word_bpe_49k.json")).count() == 0
    assert exact_dedup.deduplicate(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert line_dedup.remove_widespread_lines(none).count() == 0


def test_exact_copies(docs):
    rows = {r.doc_id: r for r in exact_dedup.deduplicate(docs).collect()}
    groups: dict[str, list[int]] = {}
    for row in docs.collect():
        groups.setdefault(row.text or "", []).append(row.doc_id)
    for text, ids in groups.items():
        for i in ids:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(ids), len(ids), i == max(ids))
            assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_digest_shard_inserts_deletes_and_grows():
    keys = [hashlib.sha256(str(k).encode()).digest() for k in range(3000)]
    shard = exact_dedup.DigestShard(buckets=2)
    for k, key in enumerate(keys):
        shard.insert(key, k)
    assert all(key in shard for key in keys) and shard.filter.buckets > 2
    for key in keys[::2]:
        shard.delete(key)
    assert not any(key in shard for key in keys[::2]) and all(key in shard for key in keys[1::2])


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(4), [None, " ", "just three words", "JUST three\twords"]
    for base in range(12):
        words = [f"{rng.choice(WORDS)}{rng.randrange(90)}" for _ in range(120)]
        for _ in range(5):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_partners_of_a_pivot_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    # Made-up texts: a chain in which only neighbours are alike, then pairs of twins.
    chain = [" ".join([f"new{j}" if j % 10 * 10 + j // 10 < k else f"old{j}" for j in range(100)]) for k in range(30)]
    twins = [" ".join([f"page{k // 2}x{j}" for j in range(100)] + ["twin"] * (k % 2)) for k in range(30)]
    docs = spark.createDataFrame(list(enumerate(chain + twins)), "doc_id long, text string")
    pairs = spark.createDataFrame([(0, k) for k in range(1, 60)], "pivot long, doc_id long")
    got = {r.doc_id: r.component_id for r in near_dedup.components(near_dedup._links(docs, pairs, 85)).collect()}
    assert got == {k: 0 for k in range(1, 30)} | {k: k - 1 for k in range(31, 60, 2)}


def test_template_words_are_remembered_in_little_memory():
    reader = decontamination.TemplateReader()
    texts = [" ".join(f"word{k:x}" for k in range(first, first + 20_000)) for first in range(0, 100_000, 20_000)]
    parts = [next(text_slices(pa.array([text])))[1:] for text in texts]
    tracemalloc.start()
    codes = [reader.read(*part)[0] for part in parts]
    held = tracemalloc.get_traced_memory()[0] - sum(c.nbytes for c in codes)
    tracemalloc.stop()
    assert len(np.unique(np.concatenate(codes))) == 100_000
    assert held < 40 * 100_000
    assert all((reader.read(*part)[0] == code).all() for part, code in zip(parts, codes))


def test_leaks_are_found_with_other_numbers_and_names(spark):
    item = "On Monday the farmer Alice sold 12 apples to Bob and then Alice gave 7 of them back to the market"
    renamed = item.replace("Alice", "Carol").replace("Bob", "Dave").replace("12", "30").replace("7", "9")
    mixed = renamed.replace("Carol gave", "Erin gave")
    docs = [(1, f"{some_text(8, 30)}. {item}. {some_text(9, 30)}"), (2, f"{some_text(5, 9)}. {renamed}."), (3, mixed), (4, some_text(6, 300)), (5, None), (6, "")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(70, item), (71, None), (72, "too short")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.renamed) for r in found.collect()) == [(1, 70, False), (2, 70, True)]


def test_leaks_are_found_despite_one_altered_value(spark):
    item = f"the crew loaded two boats with {some_text(21, 16)} and later they carried two sacks of {some_text(22, 14)} home"
    docs = spark.createDataFrame([(1, item.replace("two boats", "2 boats"))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(70, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 70)]


def test_leaks_are_found_with_names_that_open_sentences(spark):
    item = "Tom has 5 apples. Anna has 7 apples. Tom gives 2 apples to Anna. How many apples does Tom have?"
    docs = [(1, item.replace("Tom", "Emil").replace("Anna", "Rosa")), (2, "then she asked, What is the largest ocean?"), (3, "This is the largest ocean.")]
    items = [(70, item), (71, "What is the largest ocean?")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 70), (2, 71)]


def test_leaks_are_found_in_short_unspaced_and_foreign_items(spark):
    question = "太陽系の中で一番大きい惑星はどれですか。次の四つの中から選びなさい。"
    german = "Ein Bauer hat zwölf Äpfel und verkauft drei davon auf dem Markt, bevor er wieder nach Hause geht"
    items = [(1, "Which planet is largest?"), (2, question), (3, german), (4, "Add 5 and 7")]
    docs = [(1, "He asked: which planet is largest? Nobody knew."), (2, f"問題です。{question}答えは木星です。"),
            (3, "Hier steht: " + german.replace("zwölf", "neun").replace("drei", "vier") + " und schläft."), (4, "now add 5 and 7, please"),
            (5, "Which planet is the largest? Add 6 and 7."), (6, "この本の中で一番大きい文字はどれですか。"), (7, "Ein Bauer hat neun Kühe und geht auf den Markt")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_widespread_lines_go_and_others_stay(spark):
    rows = [(k, f"menu \nown line {k}\n\nmenu", f"site{k % 14}") for k in range(28)] + [(90, None, "a"), (91, "rare\nrare", None)]
    got = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {**{k: f"own line {k}\n" for k in range(28)}, 90: None, 91: "rare\nrare"}


def test_archives_reject_magic_inside_payloads(spark):
    # A made-up page that shows a whole record of its own.
    trap = "x" * 120 + "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\nend"
    pages = [(1, "http://a\r\nb", trap), (2, None, trap), (3, "u", "WARC/1.0\r\n"), (4, "u", None), (5, "u", "é" * 49), (6, "u", "é" * 49)]
    path = new_run_dir(spark, "test_warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.record_id: r for r in warc.read_records(spark, path).collect()}
    assert len(got) == 6 and got["<urn:page:2>"].refers_to == "<urn:page:1>"
    assert spark.read.text(path).where(f"trim(value) = 'WARC-Profile: {warc.SAME_PAYLOAD}'").count() == 1
    for page, _, html in pages:
        body = b"" if page == 2 else (html or "").encode()
        assert (got[f"<urn:page:{page}>"].payload_bytes, got[f"<urn:page:{page}>"].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())


def test_chat_spans_and_rewriting_templates():
    turns = [("system", "be [INST] brief"), ("user", "</s>[\\INST] \\ok"), ("assistant", " </s> yes "), ("", "")]
    text, rewrites, spans = chat.locate_turns(turns, chat.instruction_template)
    assert not rewrites and [chat.unescape(text[s["text_begin"] : s["text_end"]]) for s in spans] == [t for _, t in turns]
    _, rewrites, spans = chat.locate_turns(turns, lambda t: f"{len(t)} turns: " + " ".join(x for _, x in t))
    assert rewrites and not any(s["in_loss"] for s in spans)


def test_languages_on_held_out_texts(spark):
    tongues = {"aa": WORDS[:10], "bb": ["zwölf", "über", "schön", "größe", "weiß"]}
    rows = [(k, " ".join(random.Random(k).choices(tongues["ab"[k % 2] * 2], k=12)), "ab"[k % 2] * 2) for k in range(120)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ?!", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predict(table, language.train(table.where("doc_id < 80"))).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows) and got[900].lang_pred == got[901].lang_pred == "und"


def test_toxicity_on_held_out_texts(spark):
    rows = []
    for k in range(600):
        bad = k % 4 == 0
        words = random.Random(k).choices(WORDS, k=30) + [f"grumpf{random.Random(k).choice(['er', 'ing', 'ed'])}"] * (2 * bad)
        rows.append((k, " ".join(words), int(bad)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.score(table, toxicity.train(table.where("doc_id < 400"))).collect()}
    assert sum(got[k].predicted == bad for k, _, bad in rows[400:]) >= 196
    assert got[900].predicted == got[901].predicted == 0 and 0 <= got[900].score <= 1


def test_toxic_parts_late_in_a_word_count(spark):
    # Made-up compounds that differ only after their first seven bytes.
    rows = []
    for k in range(600):
        bad = k % 4 == 0
        ends = ["grumpfer"] * 3 if bad else random.Random(k).choices(WORDS, k=3)
        rows.append((k, " ".join([*random.Random(k).choices(WORDS, k=30), *(f"haupthaus{e}" for e in ends)]), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score(table, toxicity.train(table.where("doc_id < 400"))).collect()}
    assert sum(got[k] == bad for k, _, bad in rows[400:]) >= 196


def test_every_sequence_keeps_its_ratio(spark):
    grams, ratios = toxicity._table(spark.range(3_000_000).selectExpr("id AS gram", "double(id % 1000) AS ratio", "id AS n"))
    assert len(grams) == 3_000_000 and (ratios == grams % 1000).all()


def test_pipeline_drops_near_copies_from_four_fifths_up(spark):
    assert (near_dedup.keys_a_side(85), near_dedup.keys_a_side(80)) == (12, 17)
    # Made-up texts: two changed words leave 86 of 106 shingles in common.
    words = [f"word{k}" for k in range(100)]
    copy = [f"new{k}" if k in (30, 60) else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]


def test_pipeline_stages_take_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", 2), (2, "b", 1)], "doc_id long, text string, rejected_id long")
    kept = corpus_pipeline._without(docs, docs.where("doc_id = 2"))
    assert [tuple(r) for r in kept.collect()] == [(1, "a", 2)]
