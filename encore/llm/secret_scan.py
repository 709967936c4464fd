"""Secrets in text: known patterns, and a randomness test battery for strings
that no pattern names. Everything runs as Spark expressions.

Known kinds are assignments to secret-like names, access key ids and long hex
strings. Any other run of 20 or more characters of the base64 alphabets is a
candidate. Its encoding (letters alone, hexadecimal, base32, base36 or base64) is
inferred from its characters, and these tests follow:

* a chi-squared test of uniform use of the alphabet, in eight equal parts;
* the serial correlation of neighbouring characters;
* the runs of one character class (lower, upper, digit; marks between words
  don't count). Ordinary words and identifiers change class rarely, encoded random bytes all the
  time. The chance of so many changes in ordinary text falls with the length.

* the letters, where all are of one case: how much likelier they are if all
  letters are equally frequent than if they are as frequent as in writing.

The first two must be consistent with random data. The others give a p-value
for "ordinary text", to which Benjamini-Hochberg control is applied over all
candidates of the corpus, separately by length, so that many short ordinary
strings don't change what long ones must show.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.scratch import stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABETS = {
    "letters": "abcdefghijklmnopqrstuvwxyz",
    "hex": "0123456789abcdef",
    "base32": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Shares of the letters a to z in European writing, in thousandths, roughly: the highest of several languages.
LETTERS = (125, 22, 50, 58, 174, 23, 30, 61, 76, 8, 15, 60, 32, 98, 87, 31, 14, 70, 79, 93, 63, 18, 24, 5, 20, 11)
SPAN = "array<struct<start:int,kind:int,end:int>>"
FOUND = "array<struct<start:int,end:int,match:string,value:string>>"
#: Share of neighbouring characters that differ in class in ordinary text, at most.
ORDINARY_CHANGES = 0.05
#: A candidate is not random if uniform random data is so uneven or correlated this rarely.
UNLIKELY_Z = 3.1
BINS_PER_TENFOLD = 4


def located(text: Column, pattern: str, value_group: int = 0) -> Column:
    """The leftmost non-overlapping matches with their places in code points:
    the text between matches gives the distances."""
    steps = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        end = begin + F.length(x["match"])
        one = F.struct(begin.alias("start"), end.alias("end"), x["match"].alias("match"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(one)).alias("found"))

    whole = F.filter(steps, lambda x: x["match"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(whole, start, step, lambda a: a["found"])).otherwise(
        F.array().cast(FOUND))


def _spans(found: Column, kind: str) -> Column:
    number = KINDS.index(kind)
    return F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end"))).cast(SPAN)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _letter_evidence(letter: Column) -> Column:
    """The logarithm of how much likelier a small letter is in random data than in writing, 0 for other characters."""
    ratios = F.array(*[F.lit(math.log(sum(LETTERS) / len(LETTERS) / n)) for n in LETTERS])
    return F.when(letter.rlike("[a-z]"), F.element_at(ratios, F.ascii(letter) - 96)).otherwise(0.0)


def battery(value: Column) -> Column:
    """struct(random boolean, p double): whether uniformity and serial
    correlation are consistent with random data in the inferred encoding, and
    a bound on the chance that ordinary text changes class so often."""
    bare = F.translate(F.rtrim(value, F.lit("=")), "-_", "+/")
    one_case = bare.rlike("^([0-9a-z]+|[0-9A-Z]+)$")
    folded = F.when(one_case, F.lower(bare)).otherwise(bare)
    alphabet = F.lit(ALPHABETS["base64"])
    for name, pattern in (("base36", "^[a-z0-9]+$"), ("base32", "^[a-z2-7]+$"), ("letters", "^[a-z]+$"), ("hex", "^[0-9a-f]+$")):
        alphabet = F.when(one_case & folded.rlike(pattern), F.lit(ALPHABETS[name])).otherwise(alphabet)
    letters = F.split(folded, "")
    letters = F.filter(letters, lambda c: c != "")
    prepared = F.struct(
        F.transform(letters, lambda c: (F.instr(alphabet, c) - 1).cast("double")).alias("codes"),
        F.transform(letters, lambda c: F.when(c.rlike("[a-z]"), 0).when(c.rlike("[A-Z]"), 1)
                    .when(c.rlike("[0-9]"), 2).otherwise(3)).alias("classes"),
        F.length(alphabet).cast("double").alias("symbols"),
        F.when(one_case, _sum(F.transform(letters, _letter_evidence))).otherwise(0.0).alias("letters"),
        F.greatest(F.size(letters), F.lit(2)).cast("double").alias("n"),
    )

    def tested(x: Column) -> Column:
        codes, n = x["codes"], x["n"]
        eighths = F.transform(codes, lambda c: F.floor(c * 8 / x["symbols"]))
        squares = _sum(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda b: F.pow(
            F.size(F.filter(eighths, lambda e: e == b)).cast("double"), F.lit(2.0))))
        uneven = squares * 8 / n - n
        uneven_z = (F.cbrt(F.greatest(uneven, F.lit(0.0)) / 7) - (1 - 2 / 63)) / (2 / 63) ** 0.5
        mean = _sum(codes) / n
        centred = F.transform(codes, lambda c: c - mean)
        pairs = F.zip_with(F.slice(centred, 1, F.greatest(F.size(centred) - 1, F.lit(0))), F.slice(centred, 2, F.size(centred)),
                           lambda a, b: a * b)
        spread = _sum(F.transform(centred, lambda c: c * c))
        serial_z = F.when(spread > 0, _sum(pairs) / spread * F.sqrt(n)).otherwise(F.lit(99.0))
        kinds = x["classes"]
        changes = _sum(F.zip_with(F.slice(kinds, 1, F.greatest(F.size(kinds) - 1, F.lit(0))), F.slice(kinds, 2, F.size(kinds)),
                                  lambda a, b: ((a != b) & (a < 3) & (b < 3)).cast("double")))
        share, e = changes / (n - 1), ORDINARY_CHANGES
        excess = share * F.log(F.greatest(share, F.lit(1e-9)) / e) + F.when(share < 1, (1 - share) * F.log(
            F.greatest(1 - share, F.lit(1e-9)) / (1 - e))).otherwise(0.0)
        return F.struct(
            ((uneven_z < UNLIKELY_Z) & (F.abs(serial_z) < UNLIKELY_Z)).alias("random"),
            F.least(F.lit(1.0), F.exp(-F.when(share > e, (n - 1) * excess).otherwise(0.0) - x["letters"])).alias("p"),
        )

    return F.element_at(F.transform(F.array(prepared), tested), 1)


def length_class(length: Column) -> Column:
    """Candidates are compared with others of 20-27, 28-39, 40-79 and 80 or more characters."""
    return F.when(length < 28, 0).when(length < 40, 1).when(length < 80, 2).otherwise(3)


def _thresholds(tested: DataFrame, false_share: float) -> dict[int, int]:
    """For each length class the least bin of -log10(p) to report, so that no
    more than `false_share` of what is reported is expected to be ordinary."""
    counts = tested.select(F.explode("candidates").alias("c")).groupBy("c.length_class", "c.bin").count()
    whole = Window.partitionBy("length_class")
    better = whole.orderBy(F.desc("bin"))
    ranked = counts.select("length_class", "bin", F.sum("count").over(better).alias("above"),
                           F.sum("count").over(whole).alias("all"))
    passed = ranked.where(F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_TENFOLD) <= false_share * F.col("above") / F.col("all"))
    return {r[0]: r[1] for r in passed.groupBy("length_class").agg(F.min("bin")).collect()}


def secret_spans(docs: DataFrame, false_share: float = 0.01, text: str = "text",
                 keep_text: bool = True) -> DataFrame:
    """`docs` with a column `spans`: (start, kind, end) of every secret, by
    start and kind, in code points with an exclusive end. `kind` is a place in
    KINDS; a `random` span never overlaps one of the other kinds.

    Null and empty texts have no spans; repeated rows are treated alike. An
    existing column `spans` is replaced. Without `keep_text` the text column
    is left out, which saves space between the two steps.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(located(whole, ASSIGN, 2), lambda x: F.length(x["value"]) >= 8)
    docs = docs.drop("spans", "candidates").withColumn("spans", F.concat(
        _spans(assigned, "assign"), _spans(located(whole, ACCESS), "access"), _spans(located(whole, HEX), "hex")))
    fresh = F.filter(located(whole, CANDIDATE), lambda x: ~F.exists(
        F.col("spans"), lambda s: (s["start"] < x["end"]) & (s["end"] > x["start"])))
    docs = docs.withColumn("candidates", fresh)
    docs = docs.withColumn("candidates", F.transform("candidates", lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), length_class(F.length(x["match"])).alias("length_class"),
        battery(x["match"]).alias("test"))))
    docs = docs.withColumn("candidates", F.transform("candidates", lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["length_class"].alias("length_class"),
        x["test"]["random"].alias("random"),
        F.floor(-F.log10(F.greatest(x["test"]["p"], F.lit(1e-99))) * BINS_PER_TENFOLD).cast("int").alias("bin"))))
    tested = stored(docs if keep_text else docs.drop(text), "secrets")
    least = _thresholds(tested, false_share)
    never = 1 << 30
    needed = lambda x: F.element_at(F.array(*[F.lit(least.get(i, never)) for i in range(4)]), x["length_class"] + 1)
    found = F.filter("candidates", lambda x: x["random"] & (x["bin"] >= needed(x)))
    return tested.withColumn("spans", F.array_sort(F.concat("spans", _spans(found, "random")))).drop("candidates")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """`text` with every span, overlapping ones together, replaced by `mark`."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"]).alias("out"))

    rest = F.aggregate(spans, start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def span_list(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
