"""Secrets in documents: credentials of known form, and strings that look randomly generated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from amity.llm.columns import let, running
from amity.sources.storage import write_round

# Known forms: kind, pattern, and the part that must have a least number of characters (group, length).
# A match that is too short still uses up its text.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)

RANDOM = "random"
CANDIDATE = "[A-Za-z0-9+/_-]"
# Encodings tried in this order: all characters that may occur, in the order of their values.
ENCODINGS = (
    ("hex", "0123456789abcdef"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
# Chance that two characters of ordinary English text are equal, and that one character is in a narrow alphabet.
TEXT_COINCIDENCE = 0.066
TEXT_SHARE = {"hex": 0.23, "base32": 0.05}
SPAN = "array<struct<start: int, kind: int, end: int>>"
FAR = 2 ** 31 - 1


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """``start``, ``end`` and ``found`` of the leftmost non-overlapping matches, less those whose ``group`` is too short.

    Spark returns matches without positions, so these are summed up from the
    lengths of the matches and of the text between them.
    """
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern), F.char_length).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length).alias("part"))

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: p["gap"] + F.coalesce(F.char_length(p["found"]), F.lit(0)))
        spans = F.zip_with(parts, running(lengths, lambda a, b: a + b, F.lit(0)), lambda p, at: F.struct(
            (at + p["gap"]).alias("start"), (at + p["gap"] + F.char_length(p["found"])).alias("end"), p["found"].alias("found"), p["part"].alias("part")))
        return F.filter(spans, lambda s: s["part"] >= least)

    return F.when(text.rlike(pattern), let(parts, placed))


def _spans(matches: Column, kind: int) -> Column:
    spans = F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))
    return F.coalesce(spans, F.array()).cast(SPAN)


def _apart(spans: Column, known: Column) -> Column:
    """Those of ``spans`` that overlap none of the ``known`` ones, found in one pass over both in order."""
    def kept(both: Column) -> Column:
        def ends(s: Column) -> Column:
            return F.when(s["kind"] < len(FORMS), s["end"]).otherwise(0)

        def starts(s: Column) -> Column:
            return F.when(s["kind"] < len(FORMS), s["start"]).otherwise(FAR)

        before = running(F.transform(both, ends), F.greatest, F.lit(0))
        after = F.reverse(running(F.transform(F.reverse(both), starts), F.least, F.lit(FAR)))
        marked = F.arrays_zip(both.alias("span"), before.alias("before"), after.alias("after"))
        free = F.filter(marked, lambda m: (m["span"]["kind"] == len(FORMS)) & (m["before"] <= m["span"]["start"]) & (m["after"] >= m["span"]["end"]))
        return F.transform(free, lambda m: m["span"])

    return F.when((F.size(spans) > 0) & (F.size(known) > 0), let(F.sort_array(F.concat(spans, known)), kept)).otherwise(spans)


def normal_tail(z: Column) -> Column:
    """Chance that a standard normal variable exceeds ``z``, to within 1e-7 (a rational approximation)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = series * F.exp(-z * z / 2) / 2.5066282746310002
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(token: Column) -> Column:
    """Tests of one string: ``uniform``, ``runs`` and ``serial`` as z-scores, and ``p_text``.

    The encoding is the first of ``ENCODINGS`` that holds all characters.
    ``uniform`` is the chi-squared test that all its characters are equally
    likely, by the cube-root approximation; ``runs`` counts changes between
    the lower and upper half of the alphabet; ``serial`` correlates each
    character's value with the next.  ``p_text`` is the chance that ordinary
    text of this length stays within the encoding's alphabet and repeats its
    characters as rarely as the string does.  It is large for every short
    string, whatever it holds.
    """
    alphabet = F.coalesce(*[F.when(F.translate(token, chars, "") == "", F.lit(chars)) for _, chars in ENCODINGS],
                          F.lit(ENCODINGS[-1][1]))
    narrow = F.coalesce(*[F.when(F.translate(token, chars, "") == "", F.lit(TEXT_SHARE.get(name, 1.0)))
                          for name, chars in ENCODINGS], F.lit(1.0))

    def of_alphabet(letters: Column) -> Column:
        values = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(letters, c) - 1)
        return let(values, lambda v: tests(v, F.char_length(letters).cast("double")))

    def tests(v: Column, size: Column) -> Column:
        n = F.size(v).cast("double")
        squares = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda total, x: total + F.pow(
            F.size(F.filter(v, lambda y: y == x)).cast("double"), F.lit(2.0)))
        free = size - 1
        chi = squares * size / n - n
        uniform = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda x, y: F.struct(
            x.cast("double").alias("x"), y.cast("double").alias("y")))
        middle = (size - 1) / 2
        changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + ((p["x"] > middle) != (p["y"] > middle)).cast("double"))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["x"] - middle) * (p["y"] - middle))
        serial = product / ((size * size - 1) / 12) / F.sqrt(n - 1)
        coincidence = (squares - n) / (n * (n - 1))
        error = F.sqrt(F.lit(2 * TEXT_COINCIDENCE * (1 - TEXT_COINCIDENCE)) / (n * (n - 1)))
        p_text = normal_tail((TEXT_COINCIDENCE - coincidence) / error) * F.pow(narrow, n)
        return F.struct(uniform.alias("uniform"), runs.alias("runs"), serial.alias("serial"), p_text.alias("p_text"))

    return let(alphabet, of_alphabet)


def _candidates(text: Column, least: int, significance: float) -> Column:
    """Long unbroken strings with their length band and the strength of evidence in tenths of a decade.

    The strength is 0 where one of the tests rejects a random origin.
    """
    strings = _matches(text, f"{CANDIDATE}{{{least},}}", 0, least)
    worst = F.lit(significance / 3)

    def judged(m: Column) -> Column:
        def strength(t: Column) -> Column:
            random = ((normal_tail(t["uniform"]) > worst) & (2 * normal_tail(F.abs(t["runs"])) > worst)
                      & (2 * normal_tail(F.abs(t["serial"])) > worst))
            return F.when(random, F.floor(-10 * F.log10(F.greatest(t["p_text"], F.lit(1e-30)))).cast("int")).otherwise(0)

        span = F.struct(m["start"].alias("start"), F.lit(len(FORMS)).alias("kind"), m["end"].alias("end"))
        return F.struct(span.alias("span"), F.floor(F.log2(m["end"] - m["start"])).cast("int").alias("band"),
                        let(m["found"], lambda t: let(randomness(t), strength)).alias("strength"))

    return F.coalesce(F.transform(strings, judged), F.array())


def _cutoffs(found: DataFrame, rate: float) -> dict[int, int]:
    """For each length band the least strength at which expected false finds stay under ``rate`` of all finds.

    This is the Benjamini-Hochberg rule, applied to each band on its own so
    that many short strings cannot use up what long ones have earned.  It
    needs only counts per band and strength: at most 301 for each power of two.
    """
    counts = (found.select(F.explode("candidates").alias("c")).groupBy("c.band", "c.strength").count().collect())
    cutoffs = {}
    for band in {r["band"] for r in counts}:
        own = sorted(((r["strength"], r["count"]) for r in counts if r["band"] == band), reverse=True)
        tested, finds = sum(n for _, n in own), 0
        for strength, n in own:
            finds += n
            if strength > 0 and 10 ** (-strength / 10) * tested / finds <= rate:
                cutoffs[band] = strength
    return cutoffs


def find_secrets(docs: DataFrame, least_random: int = 20, significance: float = 0.001, rate: float = 0.01) -> DataFrame:
    """Spans of secrets in every text: ``doc_id`` and ``spans`` (``start``, ``kind``, ``end``), one row per row.

    ``start`` and ``end`` count characters, ``end`` exclusive; ``kind`` indexes
    the names of ``FORMS``, and the number after them means a string of random
    look.  Such a string has at least ``least_random`` characters, overlaps no
    secret of a known form, is not told from random characters at level
    ``significance`` by three tests, and is unlike ordinary text: false finds
    are held under the share ``rate`` of all finds for each length band.

    A null text is empty.  Rows that repeat a ``doc_id`` are scanned one by one.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*[_spans(_matches(text, pattern, group, least), i) for i, (_, pattern, group, least) in enumerate(FORMS)])
    found = write_round(docs.select("doc_id", known.alias("known"),
                                    _candidates(text, least_random, significance).alias("candidates")))
    cutoffs = _cutoffs(found, rate)
    random = F.array().cast(SPAN)
    if cutoffs:
        bands = F.create_map(*[F.lit(x) for pair in cutoffs.items() for x in pair])
        strong = F.filter("candidates", lambda c: c["strength"] >= F.try_element_at(bands, c["band"]))
        random = let(F.transform(strong, lambda c: c["span"]), lambda spans: _apart(spans, F.col("known")))
    return found.select("doc_id", F.sort_array(F.concat("known", random)).alias("spans"))


def spell_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(kind) for kind, *_ in FORMS], F.lit(RANDOM))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
