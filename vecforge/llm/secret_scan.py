"""Find passwords, keys and random strings in texts, with column functions only.

Three patterns find assigned secrets, access keys and long hex strings. Other
long strings are tested for randomness against the alphabet they are written
in: a chi-squared test for even use of its characters, a runs test on its upper
and lower half, and the serial correlation of neighbours. A string that passes
all three could still be made of words and numbers, as paths and class names are.
Those fall into longer runs of one kind of character and repeat characters more
often than random strings, and a word seldom has letters up to f alone. Short
strings give weak evidence and so high p-values; the Benjamini-Hochberg rule over a
text's strings keeps the share of false finds under ``FALSE_SHARE``.

NULL and empty texts have no secrets. Offsets are code points, end exclusive.
Repeated rows have equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, number of the group whose length counts, least length.
PATTERNS = [
    ("assign", ASSIGNED, 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 1, 20),
    ("hex", r"[0-9a-f]{24,}", 1, 24),
]
KINDS = [*(p[0] for p in PATTERNS), "random"]
#: Strings that are tested for randomness.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])"
#: Pattern, characters in order, and the chance that a letter of prose and a digit of a number are among them.
ALPHABETS = [
    (r"^[0-9a-f]+$|^[0-9A-F]+$", "0123456789abcdef", 0.32, 1.0),
    (r"^[A-Z2-7]+$|^[a-z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", 1.0, 0.6),
]
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Chance that two characters of a prose word are equal.
PROSE_REPEATS = 0.066
#: Words, with or without a capital, and numbers; and how many of them a path or class name has for each character.
PIECE, PLAIN_PIECES = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+", 0.25
#: Standard errors within which each randomness test must stay.
WITHIN = 3.0
FALSE_SHARE = 0.01
NO_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _matches(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Spans of all leftmost, non-overlapping matches whose group is long enough."""
    # \G ties each search to the last match's end, so gaps add up to offsets and no gap is read twice.
    search = F.lit(rf"\G(?s:.*?)({pattern})")
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, search, F.lit(0)).alias("all"), F.regexp_extract_all(text, search, F.lit(1)).alias("match"),
        F.regexp_extract_all(text, search, F.lit(group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("spans"))

    def add(state: Column, m: Column) -> Column:
        end = state["at"] + F.length(m["all"])
        span = F.struct((end - F.length(m["match"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(zipped, start, add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(NO_SPANS))


def p_value(value: Column) -> Column:
    """Chance that a word or number looks as random as this string; 1 if it fails a randomness test."""
    plain = F.translate(value, "-_", "+/")
    folded, size = plain, F.lit(64.0)
    alphabet = F.lit(BASE64)
    inside = F.lit(1.0)
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    for pattern, letters, letter_inside, digit_inside in reversed(ALPHABETS):
        fits = value.rlike(pattern)
        chance = F.pow(F.lit(letter_inside), F.length(value) - digits) * F.pow(F.lit(digit_inside), digits)
        inside = F.when(fits, chance).otherwise(inside)
        folded = F.when(fits, F.lower(plain)).otherwise(folded)
        alphabet = F.when(fits, F.lit(letters)).otherwise(alphabet)
        size = F.when(fits, F.lit(float(len(letters)))).otherwise(size)
    n = F.length(value).cast("double")
    codes = F.transform(F.filter(F.split(folded, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c) - 1.0)
    pieces = F.size(F.regexp_extract_all(value, F.lit(PIECE), F.lit(0)))
    packed = F.array(F.struct(codes.alias("codes"), n.alias("n"), size.alias("k"), inside.alias("inside"), pieces.alias("pieces")))

    def test(s: Column) -> Column:
        codes, n, k = s["codes"], s["n"], s["k"]
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        counts = F.transform(F.array_distinct(codes), lambda c: F.size(F.filter(codes, lambda x: x == c)).cast("double"))
        squares = total(F.transform(counts, lambda c: c * c))
        uniform = (k * squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1))
        ahead = F.slice(codes, 2, F.size(codes) - 1)
        behind = F.slice(codes, 1, F.size(codes) - 1)
        changes = total(F.zip_with(behind, ahead, lambda a, b: ((a < k / 2) != (b < k / 2)).cast("double")))
        high = total(F.transform(codes, lambda c: (c >= k / 2).cast("double"))) / n
        expected = 2 * high * (1 - high) * (n - 1)
        runs = (changes - expected) / F.sqrt(F.greatest(expected * (1 - expected / n), F.lit(0.25)))
        mean = total(codes) / n
        spread = total(F.transform(codes, lambda c: (c - mean) * (c - mean)))
        serial = F.sqrt(n) * total(F.zip_with(behind, ahead, lambda a, b: (a - mean) * (b - mean))) / F.greatest(spread, F.lit(1e-9))
        passes = (uniform < WITHIN) & (F.abs(runs) < WITHIN) & (F.abs(serial) < WITHIN)
        repeats, prose = (squares - n) / 2, n * (n - 1) / 2 * PROSE_REPEATS
        broken = (s["pieces"] - n * PLAIN_PIECES) / F.sqrt(n * PLAIN_PIECES * (1 - PLAIN_PIECES))
        # How a string breaks into pieces tells more than its repeats, so it counts twice.
        z = ((prose - repeats) / F.sqrt(prose * 1.5) + 2 * broken) / 5**0.5
        tail = F.exp(-z * z / 2) / (F.greatest(z, F.lit(1.0)) * 2.5066)
        # Both have to happen by chance: so broken a string, and no character outside the alphabet.
        return F.when(passes, F.when(z > 1, tail).otherwise(1.0) * s["inside"]).otherwise(1.0)

    return F.transform(packed, test)[0]


def _random_strings(text: Column) -> Column:
    """Candidate strings that stay in after control of the false share."""
    tested = F.transform(
        _matches(text, CANDIDATE, KINDS.index("random"), 1, 20),
        lambda s: F.struct(p_value(s["value"]).alias("p"), s.alias("span")),
    )

    def controlled(sorted_: Column) -> Column:
        rank = lambda s, i: F.when(s["p"] <= FALSE_SHARE * (i + 1) / F.size(sorted_), i + 1).otherwise(0)
        return F.transform(F.slice(sorted_, 1, F.greatest(F.array_max(F.transform(sorted_, rank)), F.lit(0))), lambda s: s["span"])

    kept = F.transform(F.array(F.array_sort(tested)), controlled)[0]
    return F.when(text.rlike(CANDIDATE), kept).otherwise(F.array().cast(NO_SPANS))


def find_secrets(df: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """Add an array of (start, kind, end, value), ordered by start and kind.

    ``kind`` is a position in ``KINDS``. Random strings that overlap a pattern's
    span are left out.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*(_matches(column, pattern, k, group, least) for k, (_, pattern, group, least) in enumerate(PATTERNS)))
    df = df.withColumn(output, F.struct(base.alias("base"), _random_strings(column).alias("more")))
    base, more = F.col(output)["base"], F.col(output)["more"]
    apart = F.filter(more, lambda m: ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return df.withColumn(output, F.array_sort(F.concat(base, apart)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(df: DataFrame, text: str = "text", spans: str = "secrets", mark: str = "[REDACTED]") -> DataFrame:
    """Replace the found spans in the text, overlapping ones by a single mark."""
    column = F.col(text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.concat(state["out"], F.substring(column, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(fresh, gap).otherwise(state["out"]).alias("out"))

    clean = F.aggregate(F.col(spans), start, cut, lambda s: F.concat(s["out"], F.substring(column, s["at"] + 1, F.length(column))))
    return df.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(column))
