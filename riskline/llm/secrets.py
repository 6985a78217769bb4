r"""Find and redact secrets in texts with Spark SQL functions alone.

Known forms come first: credentials assigned to a telling name, cloud access keys and long
hexadecimal strings. Beyond them, any long unbroken string of letters, digits and marks is a
candidate. A window slides over it; the window's Shannon entropy changes only by the counts of
the character that leaves and the one that enters. A candidate whose highest entropy reaches the
bar of its character class is reported, unless an allow-listed form (a UUID, words joined by
marks) explains it. Where known forms cover part of a candidate, what is left of it is judged.

Every text is judged by itself: no shuffle, no Python. Places are code points from 0, ends are
exclusive. Null and empty texts hold nothing and are kept; repeated rows are reported each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known forms: kind, expression, the group whose length counts, and the least length.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
#: An equivalent test that rules most texts out quickly.
QUICK = {"access": r"AKIA[A-Z0-9]{14}", "hex": r"[0-9a-f]{16}"}
CANDIDATE = r"[A-Za-z0-9+/_=-]+"
WINDOW = 20
#: Character classes, the first that fits a candidate, and the bits a window needs.
CLASSES = (("^[0-9a-fA-F]+$", 3.0), ("^[0-9a-z]+$|^[0-9A-Z]+$", 3.6), ("", 3.8))
#: Forms that look random but are not secret: UUIDs, and words joined by marks with short numbers.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[+/_=-]*([A-Za-z]+[0-9]{0,4}|[0-9]{1,4})([+/_=-]+([A-Za-z]+[0-9]{0,4}|[0-9]{1,4}))*[+/_=-]*$",
)
PLACEHOLDER = "[SECRET]"

_NO_SPANS = "cast(array() as array<struct<start: long, rank: int, end: long>>)"


def _places(text: str, pattern: str, group: int, least: int, rank: int) -> Column:
    """Spans of the matches whose group is long enough, from the lengths of what lies between all matches."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr(_NO_SPANS).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["hit"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(F.length(x["part"]) >= least, F.array_append(state["spans"], span)).otherwise(
                            state["spans"]).alias("spans"))

    return F.aggregate(found, start, step, lambda state: state["spans"])


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` consecutive characters; 0 for shorter strings."""
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def count_in(part: Column, letter: Column) -> Column:
        return (F.length(part) - F.length(F.replace(part, letter, F.lit("")))).cast("double")

    first = F.substring(string, 1, window)
    total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0),
                        lambda s, letter: s + F.when(letter == "", 0.0).otherwise(weight(count_in(first, letter))))
    state = F.struct(total.alias("sum"), total.alias("least"))

    def slide(s: Column, k: Column) -> Column:
        """From the window at k to the next: one count falls, one rises."""
        part = F.substring(string, k, F.lit(window))
        leaves, enters = F.substring(string, k, F.lit(1)), F.substring(string, k + window, F.lit(1))
        gone, come = count_in(part, leaves), count_in(part, enters)
        total = F.when(leaves == enters, s["sum"]).otherwise(
            s["sum"] - weight(gone) + weight(gone - 1) - weight(come) + weight(come + 1))
        return F.struct(total.alias("sum"), F.least(s["least"], total).alias("least"))

    steps = F.when(F.length(string) > window, F.sequence(F.lit(1), F.length(string) - window)).otherwise(
        F.expr("cast(array() as array<int>)"))
    least = F.aggregate(steps, state, slide, lambda s: s["least"])
    return F.when(F.length(string) >= window, F.log2(F.lit(float(window))) - least / window).otherwise(F.lit(0.0))


def _random_looking(string: Column) -> Column:
    bar = None
    for pattern, bits in reversed(CLASSES):
        bar = F.lit(bits) if bar is None else F.when(string.rlike(pattern), bits).otherwise(bar)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= string.rlike(pattern)
    mixed = string.rlike("[0-9]") & string.rlike("[A-Za-z]")
    return mixed & ~allowed & (window_entropy(string) >= bar)


def _outside(span: Column, known: Column) -> Column:
    """The parts of ``span`` that no known span, sorted by start, covers, if a window fits in."""
    def with_part(spans: Column, start: Column, end: Column) -> Column:
        part = F.struct(start.alias("start"), span["rank"].alias("rank"), end.alias("end"))
        return F.when(end - start >= WINDOW, F.array_append(spans, part)).otherwise(spans)

    state = F.struct(span["start"].alias("at"), F.expr(_NO_SPANS).alias("spans"))
    return F.aggregate(known, state, lambda s, k: F.struct(
        F.greatest(s["at"], k["end"]).alias("at"), with_part(s["spans"], s["at"], k["start"]).alias("spans")),
        lambda s: with_part(s["spans"], s["at"], span["end"]))


def find_secrets(docs: DataFrame, text_col: str = "text", into: str = "secret_spans") -> DataFrame:
    """``docs`` with one more column: the spans (start, rank, end) by start, where rank counts FORMS and, last,
    strings found by entropy."""
    names = {f"__{into}_{kind}": (pattern, group, least, rank, QUICK.get(kind, pattern))
             for rank, (kind, pattern, group, least) in enumerate(FORMS)}
    text = "__text_of_secrets"
    df = docs.withColumn(text, F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")))
    df = df.withColumns({
        name: F.when(F.col(text).rlike(quick), _places(text, pattern, group, least, rank)).otherwise(F.expr(_NO_SPANS))
        for name, (pattern, group, least, rank, quick) in names.items()})
    known, guessed = f"__{into}_known", f"__{into}_guessed"
    df = df.withColumns({
        known: F.array_sort(F.concat(*names)),
        guessed: F.when(F.col(text).rlike(r"[A-Za-z0-9+/_=-]{%d}" % WINDOW),
                        _places(text, CANDIDATE, 0, WINDOW, len(FORMS))).otherwise(F.expr(_NO_SPANS))})
    left = F.flatten(F.transform(guessed, lambda g: _outside(g, F.filter(
        known, lambda k: (k["start"] < g["end"]) & (g["start"] < k["end"])))))
    apart = F.filter(left, lambda g: _random_looking(
        F.substring(F.col(text), (g["start"] + 1).cast("int"), (g["end"] - g["start"]).cast("int"))))
    return df.withColumn(into, F.array_sort(F.concat(known, apart))).drop(text, known, guessed, *names)


def redact_secrets(docs: DataFrame, text_col: str = "text", placeholder: str = PLACEHOLDER) -> DataFrame:
    """``docs`` with every secret in the text replaced; spans that overlap share one placeholder."""
    spans, text = "__spans_to_redact", F.col(f"`{text_col}`")
    state = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        between = F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.when(
            (x["start"] < s["at"]) & (s["at"] > 0), s["out"]).otherwise(
            F.concat(s["out"], between, F.lit(placeholder))).alias("out"))

    clean = F.aggregate(spans, state, step, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return find_secrets(docs, text_col, spans).withColumn(
        text_col, F.when(F.size(spans) > 0, clean).otherwise(text)).drop(spans)


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(kind) for kind, *_ in FORMS], F.lit("entropy"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where secrets stand in every document: counts of the known forms and all spans."""
    return summarise_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))


def _number_of(rank: int) -> Column:
    return F.size(F.filter("secret_spans", lambda s: s["rank"] == rank)).cast("long")


def summarise_secrets(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): how often each known form occurs, a digest of the known spans, and all spans."""
    found = find_secrets(docs)
    known = F.filter("secret_spans", lambda s: s["rank"] < len(FORMS))
    return found.select("doc_id", *[_number_of(rank).alias(f"n_{kind}") for rank, (kind, *_) in enumerate(FORMS)],
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secret_spans")).alias("spans"))
