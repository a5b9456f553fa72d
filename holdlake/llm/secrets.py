"""Secrets in documents: known forms, and strings that look random.

Known forms are matched with regular expressions.  Other long tokens are
judged by two character Markov models, one of random strings and one of
ordinary identifiers and words, by the log-likelihood ratio of the two.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name, pattern, group that holds the secret and its least length; in the order in which equal starts are listed.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# Signs that a text must hold for a kind to be worth matching.
HINTS = {"assign": (":", "="), "access": ("AKIA",), "hex": ()}

TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
WORD = r"[A-Za-z0-9_-]{6,}"
SAMPLE_DOCS = 20_000
# Chosen on 10,399 identifiers with digits from Python packages and 2,972 random keys, none of them used for training.
MIN_RATIO = 0.5
# Ordinary names as they stand in programs, most with digits; many corpora hold too few of them to learn from.
NAMES = """
utf8 utf16 sha1 sha256 sha512 md5 crc32 base64 base32 int8 int16 int32 int64 uint8 uint16 uint32 uint64 float32 float64 complex128 ipv4 ipv6
x86_64 arm64 amd64 win32 win64 linux64 http2 http1 oauth2 s3 ec2 k8s i18n l10n log10 log2 atan2 exp2 sqrt2 vec2 vec3 vec4 mat4 point3d array2d conv1d conv2d
conv3d layer1 layer2 block3 stage4 step5 item6 part7 level8 group9 test0 test1 test2 test3 phase0 axis0 axis1 python3 python2 java8 java11 java17 es6 es2015
html5 css3 mp3 mp4 h264 h265 latin1 iso8601 iso_8859_1 rfc2822 rfc3339 rfc7231 cp1252 windows1252 unicode16 version1 version2 v1 v2 v3 v4 api/v1 api/v2 sql/v2
convertInt32ToInt64 toBase64String fromUtf8Bytes getUtf16Length parseIso8601Date readUInt32LE writeInt16BE encodeBase64Url decodeUtf8String getById2 user2Name
x509Certificate Sha256Digest Md5Hash Http2Client OAuth2Token Vector3Float Matrix4x4 Log4jLogger Slf4jLogger JUnit4Runner Python3Parser Py4JGateway Win32Window
get_user_2 test_case_12 column_10 value_2024 report_2023_12 year2020 page_100 size_1024 width_1920 height_1080 issue_1234 item-15 section-3 chapter-12 2nd_item 3rd_party
1st_place 10th_row 64bit 32bit 16bit 8bit 100ms 30s 24h 7days 2024-01-15 2023-12-31 20240115 release-1 build-42 node-18 python-3 gpt2 gpt-4 bert-base-12 resnet50 vgg16
phase2Async loadV2Async handler1Callback listener2Event step3Result field4Value index5Key getUserName getElementById setValueAt toString fromString isEnabled hasNext
createNewInstance findAllByName updateLastModified onClickListener myVariableName DataFrameReader StringBuilder AbstractFactoryBean org/apache/spark com/google/common
src/main/java lib/python3 usr/local/bin max_batch_size num_hidden_layers default_timeout_seconds MAX_BUFFER_SIZE DEFAULT_PORT_8080 HTTP_STATUS_404 ERROR_CODE_500
"""
FIRST, CODES = 32, 95  # printable ASCII


@dataclass
class RandomStringModel:
    """Log-likelihood ratio (random over ordinary) of each pair of printable characters, row by row."""

    ratios: list[float]


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once however often the function names it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with all before it, by joining ever farther neighbours; ``join`` must ignore a null on its right."""

    def scan(values: Column) -> Column:
        steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")), lambda n: F.pow(F.lit(2), n).cast("int"))
        return F.aggregate(steps, values, lambda joined, step: F.transform(joined, lambda x, i: join(x, F.get(joined, i - step))))

    return _once(values, scan)


def _places(text: Column, pattern: str, group: int, kind: int, counts: Callable[[Column], Column]) -> Column:
    """Start, kind and end (in characters, exclusive) of the matches whose ``group`` counts."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    parts = F.arrays_zip(gaps.alias("gap"), F.transform(matches, F.char_length).alias("size"), F.transform(values, counts).alias("counts"))

    def place(parts: Column) -> Column:
        ends = _running(F.transform(parts, lambda p: p["gap"] + F.coalesce(p["size"], F.lit(0))), lambda x, before: x + F.coalesce(before, F.lit(0)))
        placed = F.zip_with(parts, ends, lambda p, end: F.struct((end - p["size"]).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), p["counts"].alias("counts")))
        return F.transform(F.filter(placed, lambda p: p["counts"]), lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))

    return _once(parts, place)


def _none() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int>>")


def known_secrets(text: Column) -> Column:
    """Places of all known forms, by start and then kind; matches of one kind never overlap."""
    found = []
    for number, (kind, pattern, group, least) in enumerate(KINDS):
        likely = F.lit(True) if not HINTS[kind] else F.lit(False)
        for hint in HINTS[kind]:
            likely = likely | F.contains(text, F.lit(hint))
        found.append(F.when(likely & text.rlike(pattern), _places(text, pattern, group, number, lambda v: F.char_length(v) >= least)).otherwise(_none()))
    return F.array_sort(F.concat(*found))


def fit_random_strings(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> RandomStringModel:
    """Learn both models from about ``sample_docs`` documents at most.

    The random model is half learned from the values of known secrets, and half
    takes all letters and digits as equally likely.  The ordinary one is half
    learned from words without any digit, and half from ``NAMES`` and the names
    with digits that stand outside known secrets and are too short for a key.
    """
    total = docs.count()
    share = min(1.0, sample_docs / max(total, 1))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 62)) < int(share * (1 << 62))).select(F.coalesce("text", F.lit("")).alias("text"))
    values = [
        F.when(F.col("text").rlike(pattern), F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).otherwise(F.array().cast("array<string>"))
        for _, pattern, group, _ in KINDS
    ]
    rest = F.col("text")
    for _, pattern, _, _ in KINDS:
        rest = F.regexp_replace(rest, pattern, " ")
    words = F.filter(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)), lambda w: ~w.rlike("[0-9]") | (w.rlike("[A-Za-z]") & (F.char_length(w) < 16)))
    strings = chosen.select(
        F.explode(
            F.concat(
                F.transform(F.filter(F.concat(*values), lambda v: v.rlike("[0-9]")), lambda v: F.struct(v.alias("string"), F.lit("random").alias("model"))),
                F.transform(words, lambda v: F.struct(v.alias("string"), F.when(v.rlike("[0-9]"), "name").otherwise("word").alias("model"))),
            )
        ).alias("s")
    ).select("s.string", "s.model")
    # Every distinct string counts once, so copies of a document don't weigh more.
    pairs = strings.distinct().select("model", F.explode(_pair_codes(F.col("string"))).alias("pair"))
    counts = Counter({(row["model"], row["pair"]): row["n"] for row in pairs.groupBy("model", "pair").agg(F.count("*").alias("n")).collect()})
    for name in NAMES.split():
        counts.update(("name", (ord(a) - FIRST) * CODES + ord(b) - FIRST) for a, b in zip(name, name[1:]))
    key_signs = {ord(c) - FIRST for c in string.ascii_letters + string.digits + "+/"}
    even = _shares([float(second in key_signs) for second in range(CODES)], 0.01)
    ratios = []
    for first in range(CODES):
        row = lambda model: [counts[model, first * CODES + second] for second in range(CODES)]
        random = zip(_shares(row("random"), 1.0), even)
        ordinary = zip(_shares(row("word"), 1.0), _shares(row("name"), 0.05))
        ratios += [_log(sum(r)) - _log(sum(o)) for r, o in zip(random, ordinary)]
    return RandomStringModel(ratios)


def _shares(counts: list[float], start: float) -> list[float]:
    """Shares of the counts after adding ``start`` to each."""
    total = sum(counts) + start * len(counts)
    return [(n + start) / total for n in counts]


def _log(x: float) -> float:
    from math import log

    return log(x)


def _pair_codes(string: Column) -> Column:
    """Index of each pair of neighbouring characters in the table of ratios."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - FIRST)
    pairs = lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: a * CODES + b)
    return _once(codes, pairs)


def random_strings(text: Column, model: RandomStringModel, min_ratio: float = MIN_RATIO) -> Column:
    """Places of tokens with letters and digits that the random model explains better by ``min_ratio`` per character."""
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in model.ratios)), ",").cast("array<double>")

    def looks_random(token: Column) -> Column:
        total = F.aggregate(_pair_codes(token), F.lit(0.0), lambda total, pair: total + F.element_at(ratios, pair + 1))
        return token.rlike("[0-9]") & token.rlike("[A-Za-z]") & (total >= min_ratio * F.char_length(token))

    return F.when(text.rlike("[0-9]") & text.rlike(TOKEN), _places(text, TOKEN, 0, len(KINDS), looks_random)).otherwise(_none())


def _without_overlaps(known: Column, others: Column) -> Column:
    """All ``known`` places and those ``others`` that overlap none of them, by start."""

    def apart(places: Column) -> Column:
        is_known = lambda p: p["kind"] < len(KINDS)
        ends = F.transform(places, lambda p: F.when(is_known(p), p["end"]))
        starts = F.transform(F.reverse(places), lambda p: F.when(is_known(p), p["start"]))
        # How far known places from the left reach, and where the next one to the right begins.
        reached, ahead = _running(ends, F.greatest), F.reverse(_running(starts, F.least))
        clear = lambda p, edge: is_known(p) | ((F.coalesce(edge["reached"], F.lit(0)) <= p["start"]) & (F.coalesce(edge["ahead"], p["end"]) >= p["end"]))
        checked = F.zip_with(places, F.arrays_zip(reached.alias("reached"), ahead.alias("ahead")), lambda p, edge: F.when(clear(p, edge), p))
        return F.filter(checked, lambda p: p.isNotNull())

    return F.when(F.size(others) > 0, _once(F.array_sort(F.concat(known, others)), apart)).otherwise(known)


def find_secrets(docs: DataFrame, model: RandomStringModel) -> DataFrame:
    """``doc_id``, ``known`` and ``places`` for every document.

    ``known`` has the known forms; ``places`` adds strings that look random and
    overlap none of them.  A null or empty text has no places.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", known_secrets(text).alias("known"), random_strings(text, model).alias("others"))
    return found.select("doc_id", "known", _without_overlaps(F.col("known"), F.col("others")).alias("places"))


def describe_secrets(found: DataFrame) -> DataFrame:
    """Counts by kind, the places as ``kind:start:end`` text, and a digest of the known ones."""
    names = F.array(*(F.lit(kind) for kind, *_ in KINDS), F.lit("random"))
    written = lambda places: F.array_join(
        F.transform(places, lambda p: F.concat_ws(":", F.element_at(names, p["kind"] + 1), p["start"], p["end"])), ","
    )
    count = lambda number: F.size(F.filter("known", lambda p: p["kind"] == number)).cast("long")
    return found.select(
        "doc_id",
        *(count(number).alias(f"n_{kind}") for number, (kind, *_) in enumerate(KINDS)),
        F.sha2(written("known"), 256).alias("base_sha256"),
        written("places").alias("spans"),
    )


def mask_places(text: Column, places: Column, mask: str = "[SECRET]") -> Column:
    """The text with ``mask`` in place of each secret; overlapping places share one mask.  ``places`` are sorted."""

    def masked(given: Column) -> Column:
        # Four bytes for each character, so that a part is cut out without counting characters from the beginning.
        wide, places, ends = given["wide"], given["places"], given["ends"]
        part = lambda start, end: F.decode(F.substring(wide, start * 4 + 1, (end - start) * 4), "UTF-32")
        before = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        parts = F.transform(places, lambda p, i: F.when(p["start"] >= before(i), F.concat(part(before(i), p["start"]), F.lit(mask))).otherwise(""))
        return F.concat(F.array_join(parts, ""), part(before(F.size(places)), (F.octet_length(wide) / 4).cast("int")))

    ends = lambda places: _running(F.transform(places, lambda p: p["end"]), F.greatest)
    given = lambda places: F.struct(F.encode(text, "UTF-32").alias("wide"), places.alias("places"), ends(places).alias("ends"))
    return _once(places, lambda places: F.when(F.size(places) > 0, _once(given(places), masked)).otherwise(text))


def without_secrets(docs: DataFrame, model: RandomStringModel) -> DataFrame:
    """All rows and columns of ``docs`` with every secret in ``text`` masked; ``n_chars`` follows if there is one.

    A null text stays null.
    """
    text = F.coalesce("text", F.lit(""))
    known, others = known_secrets(text), random_strings(text, model)
    masked = docs.withColumn("text", F.when(F.col("text").isNotNull(), mask_places(text, F.array_sort(F.concat(known, others)))))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
