"""Finding benchmark questions in documents, also with other numbers and names in them.

Texts become templates: numbers, names and units turn into typed placeholders, other words
are lowered and lose their punctuation. Windows of eight template words are joined by hash
between benchmark and documents. Along each alignment of an item with a document, a value of
the item stands for the value it meets in most places: a renamed question passes, a text that
merely has the same shape does not. A capitalised word that opens a sentence may be a name or
not, so windows are hashed in both readings; common words stand only for themselves. Windows that
contradict this don't count, unless they are verbatim.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.shingles import mix
from candleworks.llm.storage import written
from candleworks.llm.text_bytes import text_slices

WINDOW = 8
SHORTEST = 5  # items of fewer words count only verbatim
MIN_SHARE = 0.5
MIN_WINDOWS = 6
CHARACTERS_PER_WORD = 3  # where a script has no spaces, so many times the windows are asked for
FILTER_BITS = 1 << 23
KEPT_WORDS = 600_000

# Number words and units of measure that stand for a value in a question: English, German, French, Spanish.
NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen
    twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen half
    null zwei drei vier fünf sechs sieben acht neun zehn elf zwölf dreizehn vierzehn fünfzehn sechzehn siebzehn achtzehn neunzehn
    zwanzig dreißig vierzig fünfzig sechzig siebzig achtzig neunzig hundert tausend dutzend
    deux trois quatre cinq sept huit neuf dix onze douze treize quatorze quinze seize vingt trente quarante cinquante soixante cent mille
    dos tres cuatro cinco seis siete ocho nueve diez doce trece catorce quince veinte treinta cuarenta cincuenta sesenta setenta
    ochenta noventa cien ciento mil""".split())
UNITS = frozenset("""
    mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons
    ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
    cents dollar dollars euro euros percent degree degrees meter meters metre metres kilometer kilometers kilometre kilometres
    gramm kilogramm pfund tonnen sekunden minuten stunde stunden tag tage tagen woche wochen monat monate jahr jahre jahren prozent
    mètre mètres kilomètres grammes secondes heure heures jour jours semaine semaines mois ans années
    metro metros kilómetros gramos litro litros segundos minuto minutos hora horas día días semana semanas meses año años""".split())

# Words that are no names, also when they are capitalised.
COMMON_WORDS = frozenset("a an the this that these those there here it its he his him she her they their them we our us you your i my me what which who whom whose when where why how if in on at by for from to of off with without and or but so as after before during while since until then than all any both each every some many much most more no not is are was were be been do does did has have had can could will would shall should may might must let find given suppose calculate compute determine consider explain describe name list".split()
                         + "der die das ein eine er sie es wir ihr ich was wer wie wo wann warum und oder aber wenn in im am auf mit von für le la les un une il elle ils nous vous je que qui quoi quand où comment pourquoi et ou mais si dans sur avec pour el los las una ella ellos qué quién cuándo dónde cómo y o pero en con por para".split())

UNSPACED = "[\\u0e00-\\u0eff\\u3000-\\u9fff]"
_EDGES = re.compile(r"^[^\w+-]+|[^\w%]+$")
_NUMBER = re.compile(r"[+-]?\W?\d[\d.,:/]*(?:%|st|nd|rd|th|[a-z]{1,2})?")
_ENDS = re.compile(r"[.!?:;…][\"'”’)\]]*$")
NUMBER, UNIT, NAME = 1, 2, 3
KIND_CODES = mix(np.arange(4, dtype=np.uint64) + np.uint64(1))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.array([1] + [_BASE] * (WINDOW - 1), dtype=np.uint64))


def _word(raw: bytes) -> tuple[str, int, bool, bool]:
    """Its bare form, what it surely stands for (0: itself), whether it is capitalised, whether it ends a sentence."""
    text = raw.decode("utf-8", "replace")
    if text.isalpha():
        low = text.lower()
        return low, NUMBER if low in NUMBER_WORDS else UNIT if low in UNITS else 0, len(text) > 1 and text.istitle(), False
    bare = _EDGES.sub("", text)
    low = bare.lower()
    kind = NUMBER if low in NUMBER_WORDS or _NUMBER.fullmatch(low) else UNIT if low in UNITS else 0
    return low, kind, len(bare) > 1 and bare[0].isupper() and bare[1:].islower(), bool(_ENDS.search(text))


_SOLID = np.ones(256, dtype=bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False


def _unspaced(data: np.ndarray) -> np.ndarray:
    """First bytes of characters of scripts without spaces: Chinese, Japanese, Thai and Lao, three bytes each."""
    found = (data >= 0xE3) & (data <= 0xE9)
    found[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    return found


class TemplateReader:
    """Turns texts into template codes and slot values; remembers a bounded number of words.

    Words are kept by hash in sorted arrays, 17 bytes each: as Python objects, half a million of
    them would take most of a worker's memory.
    """

    def __init__(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._codes = np.zeros(0, dtype=np.uint64)
        self._marks = np.zeros(0, dtype=np.uint8)  # kind, then capital, end of sentence and common word as bits

    def _learn(self, hashes: np.ndarray, new: list[bytes]) -> None:
        """Add words in ascending order of their hashes."""
        codes, marks = np.zeros(len(new), dtype=np.uint64), np.zeros(len(new), dtype=np.uint8)
        for k, raw in enumerate(new):
            low, kind, capital, ends = _word(raw)
            codes[k] = xxhash.xxh64_intdigest(low.encode()) if low else 0
            marks[k] = kind | capital << 2 | ends << 3 | (low in COMMON_WORDS) << 4
        if len(self._codes) > KEPT_WORDS:
            self._hashes, self._codes, self._marks = self._hashes[:0], self._codes[:0], self._marks[:0]
        at = np.searchsorted(self._hashes, hashes)
        self._hashes, self._codes, self._marks = (np.insert(x, at, y) for x, y in ((self._hashes, hashes), (self._codes, codes), (self._marks, marks)))

    def _looked_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Codes and marks of distinct words, those not known yet are learnt."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
        order = np.argsort(hashes)
        ranked = hashes[order]
        at = np.searchsorted(self._hashes, ranked)
        known = np.zeros(len(words), dtype=bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == ranked[inside]
        codes, marks = np.zeros(len(words), dtype=np.uint64), np.zeros(len(words), dtype=np.uint8)
        codes[order[known]], marks[order[known]] = self._codes[at[known]], self._marks[at[known]]
        if not known.all():
            new = order[~known]
            self._learn(ranked[~known], [words[k] for k in new.tolist()])
            at = np.searchsorted(self._hashes, ranked[~known])
            codes[new], marks[new] = self._codes[at], self._marks[at]
        return codes, marks

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Template codes, slot values (0 for plain words), values of plain words that may be names, and where each text's words begin.

        The lowest bit of a value tells that it is a common word.
        """
        solid = _SOLID[data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        firsts = offsets[:-1][offsets[:-1] < len(data)]
        begins[firsts] = solid[firsts]
        # Where a script has no spaces, every character is a word of its own.
        if data.max(initial=0) >= 0xE0:
            alone = _unspaced(data)
            begins |= alone
            begins[3:] |= alone[:-3] & solid[3:]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        # Words lie side by side once white space is dropped; one distinct word is read once.
        ends = np.append(np.cumsum(solid, dtype=np.int32)[starts] - 1, solid.sum()).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[solid])]).dictionary_encode()
        codes, marks = self._looked_up(pieces.dictionary.to_pylist())
        place = pieces.indices.to_numpy()
        code, marks = codes[place], marks[place]
        kind = marks & np.uint8(3)
        bounds = np.searchsorted(starts, offsets)
        lines = np.searchsorted(np.flatnonzero(data == 10), starts)
        opens = np.zeros(len(starts), dtype=bool)
        opens[1:] = (marks[:-1] & np.uint8(8) > 0) | (lines[1:] > lines[:-1])
        opens[bounds[:-1][bounds[:-1] < len(starts)]] = True
        capital = (kind == 0) & (marks & np.uint8(4) > 0)
        kind[capital & ~opens] = NAME
        words = code != 0
        slots = kind > 0
        value = code & ~np.uint64(1) | (marks >> np.uint8(4)).astype(np.uint64)
        values = np.where(slots, value, np.uint64(0))[words]
        names = np.where(capital & opens, value, np.uint64(0))[words]
        codes = np.where(slots, KIND_CODES[kind], code)[words]
        return codes, values, names, np.concatenate([[0], np.cumsum(words)])[bounds]


def _readings(codes: np.ndarray, values: np.ndarray, names: np.ndarray, starts: np.ndarray, width: int, passing: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Starts, hashes and slot values of windows, once for every choice of which possible names are names."""
    openers = np.flatnonzero(names)
    before, filled = (np.concatenate([[0], np.cumsum(x != 0)]) for x in (names, values))
    size = len(codes) - width + 1
    plain = np.full(size, width, dtype=np.uint64)
    for k in range(width):
        plain = plain * _BASE + codes[k : k + size]
    possible, taken = before[starts + width] - before[starts], filled[starts + width] - filled[starts]
    for reading in range(1 << int(possible.max(initial=0))):
        # At least half of a window must be plain words; shapes alone prove nothing.
        if 2 * reading.bit_count() > width or reading and width < SHORTEST:
            continue
        at = starts[(possible >= reading.bit_length()) & ((2 * (taken + reading.bit_count()) <= width) | (width < SHORTEST))]
        hashes = plain[at]
        chosen = [k for k in range(reading.bit_length()) if reading >> k & 1]
        for k in chosen:
            place = openers[before[at] + k]
            hashes += (KIND_CODES[NAME : NAME + 1] - codes[place]) * _POWERS[width - 1 - place + at]
        hashes = mix(hashes)
        if passing is not None:
            good = passing[_bit(hashes, 0)] & passing[_bit(hashes, 1)]
            at, hashes = at[good], hashes[good]
        slots = values[at[:, None] + np.arange(width)]
        for k in chosen:
            place = openers[before[at] + k]
            slots[np.arange(len(at)), place - at] = names[place]
        yield at, hashes, slots


def _windows(texts: DataFrame, key: str, widths: list[int] | None, passing: np.ndarray | None) -> DataFrame:
    """Windows of templates: key, at, width, hash, slot values; for the benchmark also n, the item's windows.

    Without `widths`, a text of fewer than WINDOW words gives one window of all its words.
    `passing` is a bit for each remainder of a hash; windows without their bits can't match.
    """
    shared = texts.sparkSession.sparkContext.broadcast(passing) if passing is not None else None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, bits = TemplateReader(), shared.value if shared else None
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                codes, values, names, bounds = reader.read(data, offsets)
                sizes = np.diff(bounds)
                text = np.repeat(np.arange(len(sizes)), sizes)
                for width in widths or range(1, WINDOW + 1):
                    size = len(codes) - width + 1
                    if size <= 0:
                        continue
                    whole = text[:size] == text[width - 1 :]
                    if widths is None and width < WINDOW:
                        whole &= sizes[text[:size]] == width
                    for at, hashes, slots in _readings(codes, values, names, np.flatnonzero(whole), width, bits):
                        owner = text[at]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(key).take(pa.array(owner + first)), pa.array(at - bounds[owner]), pa.array(np.full(len(at), width, np.int32)), pa.array(hashes.view(np.int64)),
                             pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * width), pa.array(slots.ravel().view(np.int64)))],
                            names=[key, "at", "width", "hash", "slots"],
                        )

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(rows, f"{key} long, at long, width int, hash long, slots array<long>")


def _bit(hashes: np.ndarray, probe: int) -> np.ndarray:
    return ((hashes >> np.uint64(24 * probe)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _filter(windows: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over the benchmark's window hashes."""
    probes = [F.shiftrightunsigned("hash", 24 * k).bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int") for k in (0, 1)]
    bits = np.zeros(FILTER_BITS, dtype=bool)
    bits[windows.select(F.explode(F.array(*probes)).alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    return bits


def _doubtful(met: Column) -> Column:
    """Pairs of values (item, doc) that aren't the most frequent ones for the item's value; equal values win a tie."""
    pairs = F.array_distinct(F.transform(met, lambda p: F.struct(p["item"].alias("item"), p["doc"].alias("doc"))))

    def votes(pair: Column) -> Column:
        return 2 * F.size(F.filter(met, lambda p: (p["item"] == pair["item"]) & (p["doc"] == pair["doc"]))) + (pair["item"] == pair["doc"]).cast("int")

    doubtful = F.filter(pairs, lambda a: F.exists(pairs, lambda b: (a["item"] == b["item"]) & (a["doc"] != b["doc"]) & (votes(b) >= votes(a))))
    return F.when(F.size(pairs) > F.size(F.array_distinct(F.transform(pairs, lambda p: p["item"]))), doubtful).otherwise(F.slice(pairs, 1, 0))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, min_windows: int = MIN_WINDOWS) -> DataFrame:
    """List which documents hold which benchmark items: one row per doc_id and item_id.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns are not read. An
    item counts as present when `min_share` of its windows are found along consistent
    alignments, or `min_windows` of them (13 words in a row). Columns: n_windows (of the item),
    n_found and renamed (whether numbers, names or units differ in a window found). An item of
    fewer than five words is found only verbatim, also one of a single word: leave such items
    out of `benchmark` if common phrases shouldn't count. In scripts without spaces each character is
    a word, and three times `min_windows` are asked for. Longer items made of placeholders mostly
    can't be told from chance and match nothing, like null and empty texts. Repeated rows and
    empty tables need no care.
    """
    items = written(_windows(benchmark, "item_id", None, None).withColumnsRenamed({"at": "item_at", "slots": "item_slots"}), "benchmark_windows")
    widths = sorted(r["width"] for r in items.select("width").distinct().collect())
    totals = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows"))
    unspaced = 2 * F.regexp_count("text", F.lit(UNSPACED)) > F.char_length("text")
    needed = F.max(F.when(unspaced, min_windows * CHARACTERS_PER_WORD).otherwise(min_windows)).alias("needed")
    totals = totals.join(benchmark.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(needed), "item_id")
    found = _windows(docs, "doc_id", widths or [WINDOW], _filter(items)).join(items, ["hash", "width"])
    met = F.transform(F.arrays_zip("item_slots", "slots"), lambda p, k: F.struct((F.col("item_at") + k).alias("place"), p["item_slots"].alias("item"), p["slots"].alias("doc")))
    window = F.struct("item_at", "width", F.filter(met, lambda p: p["item"] != 0).alias("pairs"))
    # Common words stand for themselves only.
    found = found.where(~F.exists(F.arrays_zip("item_slots", "slots"), lambda p: (p["item_slots"] != p["slots"]) & (p["item_slots"].bitwiseOR(p["slots"]).bitwiseAND(F.lit(1)) == 1)))
    lines = found.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set(window).alias("windows"))
    lines = lines.withColumn("doubtful", _doubtful(F.array_distinct(F.flatten("windows.pairs")))).select("doc_id", "item_id", "doubtful", F.explode("windows").alias("window"))
    renamed = F.exists("window.pairs", lambda p: p["item"] != p["doc"])
    sound = ~F.exists("window.pairs", lambda p: F.array_contains("doubtful", F.struct(p["item"].alias("item"), p["doc"].alias("doc"))))
    lines = lines.where(~renamed | sound & (F.col("window.width") >= SHORTEST)).groupBy("doc_id", "item_id", F.col("window.item_at").alias("place")).agg(F.min(renamed).alias("renamed"))
    leaks = lines.groupBy("doc_id", "item_id").agg(F.countDistinct("place").alias("n_found"), F.max("renamed").alias("renamed")).join(totals, "item_id")
    return leaks.where((F.col("n_found") >= min_share * F.col("n_windows")) | (F.col("n_found") >= F.col("needed"))).select("doc_id", "item_id", "n_windows", "n_found", "renamed")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items of `benchmark` in all `documents`."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
