"""Ranked search, token counts and source divergence against brute-force versions; all texts are made up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from candleworks.llm import divergence, lexical_search, token_counts

ODD_TEXTS = [None, "", " \n ", "One", "ONE one Two2", "ünï-ünï ÜNÏ é", "a" * 3000, "tie tie", "tie tie", "x1 y2 ×÷ 中文 中文"]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def table(spark, texts: list[str | None], n: int, seed: int):
    """Odd texts, then random ones over a skewed vocabulary, with columns of clashing names."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "né", "Pu") for b in ("ra", "sto", "ve", "7")]
    texts = texts + [" ".join(words[min(int(rng.expovariate(0.3)), len(words) - 1)] for _ in range(rng.randrange(60))) for _ in range(n)]
    rows = [(i * 3 % 1009, t, rng.choice(["en", "de", None]), rng.choice(["hot", "hot", "a", "b", "ü", None]), 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rank int, term string").repartition(5)


def test_ranked_search_matches_brute_force(spark):
    docs, items = table(spark, ODD_TEXTS, 300, 1), table(spark, ["", None, "nothing-here", "tie", "中文 x1 x1"], 15, 2)
    items = items.select(items.doc_id.cast("string").alias("item_id"), "text", "rank")
    found = defaultdict(list)
    for r in lexical_search.ranked_search(docs, items, shard_bytes=2000, query_block=4).orderBy("rank").collect():
        assert r["rank"] == len(found[r.item_id]) + 1
        found[r.item_id].append((r.doc_id, r.score))

    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = {r.doc_id: Counter(pattern.findall(lower(r.text))) for r in docs.collect()}
    n_docs, total = sum(bool(t) for t in terms.values()), sum(sum(t.values()) for t in terms.values())
    df = Counter(t for counts in terms.values() for t in counts)
    for item in items.collect():
        scores = []
        for doc_id, counts in terms.items():
            damping = 75 + 25 * sum(counts.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * damping)) for t in pattern.findall(lower(item.text)) if counts[t])
            scores.append((-score, doc_id))
        assert found[item.item_id] == [(d, -s) for s, d in sorted(scores)[:20] if s < 0]
    assert lexical_search.ranked_search(docs.where("doc_id < 0"), items).count() == 0
    assert lexical_search.ranked_search(docs, items.where("rank = 0")).count() == 0


@pytest.mark.parametrize("blocks", [(32, 1 << 14), (2, 5)])
def test_source_divergence_matches_brute_force(spark, blocks):
    docs = table(spark, ODD_TEXTS, 200, 3).unionByName(spark.createDataFrame([(1, None, "xx", "p", 1, ""), (2, "w", "xx", "q", 1, "")], "doc_id long, text string, lang string, source string, rank int, term string"))
    found = {(r.lang, r.source, r.part, r["rank"]): (r.item, r.value) for r in divergence.source_divergence(docs, 3, 7, *blocks).collect()}
    df, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for r in docs.collect():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(r.text))
        df[r.lang or ""].update(set(terms))
        counts[r.lang or ""][r.source or ""].update(terms)
    expected = {}
    for lang, sources in counts.items():
        kept = [t for t, n in df[lang].items() if n >= 3]
        whole = sum(sources.values(), Counter())
        share = lambda of: {t: 1 + 10**9 * (of[t] + 1) // (sum(of[k] for k in kept) + len(kept)) for t in kept}
        shares, q = {s: share(c) for s, c in sources.items()}, share(whole)
        f = lambda p, q: (p - q) * (p - q) // q
        for s, p in shares.items():
            pairs = [(o, sum(f(p[t], shares[o][t]) for t in kept)) for o in shares if o != s]
            own = [(t, f(p[t], q[t])) for t in kept if sources[s][t] and p[t] > q[t]]
            for part, rows in (("pair", pairs), ("term", own)):
                ranked = sorted(rows, key=lambda r: (-r[1], r[0].encode()))[: None if part == "pair" else 7]
                expected |= {(lang, s, part, k + 1): row for k, row in enumerate(ranked)}
    assert found == expected
    assert divergence.source_divergence(docs.where("doc_id < 0")).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_spliced_counts_equal_whole_texts(spark, tokenizer_file):
    rng = random.Random(5)
    pieces = ["word", " ", "  ", "\n\n ", "é中", "<|endoftext|>", "<|end", "it's", "12345", "...", "\t", "x" * 70]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randrange(10, 900))) for _ in range(60)] + ["x" * 5000, " " * 3000 + "a", "<|endoftext|>" * 300]
    rows = [(i // 2, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(4)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, _ in rows)
    found = token_counts.count_tokens(docs, tokenizer_file, chunk=100, overlap=30)
    assert Counter(map(tuple, found.collect())) == expected
    assert token_counts.count_tokens(docs.where("doc_id < 0"), tokenizer_file).count() == 0


def test_tokenizers_that_look_back_encode_whole_texts(spark, tokenizer_file):
    file = os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    text = "Some WORDS,  and   more. " * 50
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    size = len(Tokenizer.from_file(file).encode(text, add_special_tokens=False))
    assert token_counts.count_tokens(docs, file, chunk=100, overlap=30).first().n_tokens == size
