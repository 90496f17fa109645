"""Find credentials in whole texts with DataFrame expressions only.

Three fixed patterns find assignments, access keys and hexadecimal keys. A battery of
randomness tests finds further keys of no known form: each long token that looks
encoded is tested, in the alphabet it seems to be written in, for equal use of the
symbols (chi-squared), for runs above and below the middle symbol, and for serial
correlation. Ordinary text fails these tests and generated keys pass them.

Short tokens can pass by luck, so the decision accounts for length. Within each
alphabet and length class, the Benjamini-Hochberg procedure picks the tokens that are
not random, with a bounded share of real keys among them; the others are reported.
The p-values of a class are counted on a fixed grid, so the counts stay small
whatever the number of tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxastat.session import cut_lineage

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"
#: A token that may hold a key of another form; it needs letters and digits.
ENCODED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{24,}={0,2}"
ANY = f"{ASSIGNMENT}|(?-i:{ACCESS_KEY}|{HEX_KEY}|{ENCODED})"
KINDS = ("assign", "access", "hex", "random")

#: Alphabets from the narrowest to the widest; a token belongs to the first that covers it.
ALPHABETS = {
    "hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: Expected share of real keys among the tokens that are set aside as not random.
FALSE_DISCOVERY = 0.05
GRID = 20


def located(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, end, kind, match) of the leftmost non-overlapping matches, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    zero = F.struct(F.lit(0).alias("at"), F.expr(
        "cast(array() as array<struct<start:int,end:int,kind:string,match:string>>)").alias("spans"))

    def step(state, pair):
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.aggregate(pairs, zero, step, lambda s: s["spans"])


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, within a few hundredths of its value."""
    up = F.abs(z)
    half = 0.5 * F.exp(-0.717 * up - 0.416 * up * up)
    return F.when(z >= 0, half).otherwise(1 - half)


def randomness(tokens: DataFrame) -> DataFrame:
    """Add encoding, length class and the p-value of being random to tokens (column ``match``).

    The p-value is the smallest of the three tests', times three. Tokens outside all
    alphabets get a null encoding and p-value.
    """
    bare = F.rtrim(F.col("match"), F.lit("="))
    encoding = F.coalesce(*[
        F.when(F.translate(F.upper("bare") if name == "hex" else F.col("bare"), letters, "") == "", F.lit(name))
        for name, letters in ALPHABETS.items()])
    letters = F.element_at(F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair]), F.col("encoding"))
    named = tokens.withColumn("bare", bare).withColumn("encoding", encoding).withColumn("letters", letters)
    named = named.withColumn("bare", F.when(F.col("encoding") == "hex", F.upper("bare")).otherwise(F.col("bare")))
    measured = named.withColumns({"n": F.length("bare"), "k": F.length("letters").cast("double")})
    # Each letter of the alphabet is counted once, so a long token takes time in proportion to its length.
    of = lambda letter: (F.col("n") - F.length(F.replace("bare", letter, F.lit("")))).cast("double")
    symbols = F.filter(F.split("bare", ""), lambda s: s != "")
    measured = measured.withColumns({
        "same": F.aggregate(F.filter(F.split("letters", ""), lambda s: s != ""), F.lit(0.0), lambda a, s: a + of(s) * of(s)),
        "values": F.transform(symbols, lambda s: F.position(s, F.col("letters")) - (F.col("k") + 1) / 2),
    })
    start = F.struct(F.lit(None).cast("double").alias("before"), F.lit(0.0).alias("high"), F.lit(1.0).alias("runs"), F.lit(0.0).alias("product"))
    walked = F.aggregate("values", start, lambda a, v: F.struct(
        v.alias("before"), (a["high"] + F.when(v > 0, 1.0).otherwise(0.0)).alias("high"),
        (a["runs"] + F.when((a["before"] > 0) != (v > 0), 1.0).otherwise(0.0)).alias("runs"),
        (a["product"] + F.coalesce(a["before"] * v, F.lit(0.0))).alias("product")))
    n, k = F.col("n"), F.col("k")
    measured = measured.withColumn("walked", walked).select("*", "walked.*")
    expected = 1 + 2 * F.col("high") * (n - F.col("high")) / n
    spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
    chi = k * F.col("same") / n - n
    cube = (F.pow(chi / (k - 1), F.lit(1 / 3)) - (1 - 2 / (9 * (k - 1)))) / F.sqrt(2 / (9 * (k - 1)))
    serial = F.col("product") / ((k * k - 1) / 12) / F.sqrt(n - 1)
    runs_p = F.when(expected > 2, 2 * _tail(F.abs(F.col("runs") - expected) / spread)).otherwise(F.lit(0.0))
    p = F.least(F.lit(1.0), 3 * F.least(_tail(cube), runs_p, 2 * _tail(F.abs(serial))))
    return measured.select(*tokens.columns, "encoding", F.floor(F.log2(n)).cast("int").alias("length_class"),
                           F.when(F.col("encoding").isNotNull(), p).alias("p"))


def not_random_below(tested: DataFrame, rate: float = FALSE_DISCOVERY) -> DataFrame:
    """Per encoding and length class, the p-value up to which tokens are not random.

    Benjamini-Hochberg on a grid of ``GRID`` steps per power of ten down to 1e-30: the
    largest step s with s * tokens <= rate * tokens with p at most s.
    """
    step = F.least(F.lit(30 * GRID), F.floor(-GRID * F.log10(F.greatest("p", F.lit(1e-31))))).cast("int")
    grid = tested.where("p is not null").groupBy("encoding", "length_class", step.alias("step")).count()
    lists = grid.groupBy("encoding", "length_class").agg(
        F.sum("count").alias("all"), F.collect_list(F.struct("step", "count")).alias("steps"))
    edge = F.pow(F.lit(10.0), -F.col("at") / F.lit(float(GRID)))
    below = F.aggregate("steps", F.lit(0).cast("long"), lambda a, s: a + F.when(s["step"] >= F.col("at"), s["count"]).otherwise(0))
    return lists.select("*", F.explode("steps.step").alias("at")).where(
        edge * F.col("all") <= rate * below).groupBy("encoding", "length_class").agg(F.max(edge).alias("limit"))


def scan_secrets(documents: DataFrame, rate: float = FALSE_DISCOVERY) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (start, end, kind, match).

    Positions count code points, ends are exclusive, and spans are ordered by start and
    then by kind in the order of ``KINDS``. Random tokens that touch a span of a fixed
    pattern are left out. Null and empty texts have no spans; repeated rows are kept.
    """
    text = F.when(F.col("text").rlike(ANY), F.col("text")).otherwise("")
    assigned = F.filter(located(F.col("_text"), ASSIGNMENT, "assign"),
                        lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 2)) >= 6)
    fixed = F.concat(assigned, located(F.col("_text"), ACCESS_KEY, "access"), located(F.col("_text"), HEX_KEY, "hex"))
    free = F.filter(located(F.col("_text"), ENCODED, "random"), lambda r: ~F.exists(
        "fixed", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    scanned = documents.select("doc_id", F.coalesce(text, F.lit("")).alias("_text")).withColumn("fixed", fixed)
    scanned = scanned.select("doc_id", "fixed", free.alias("free"), F.monotonically_increasing_id().alias("_row"))
    scanned = cut_lineage(scanned)
    tested = randomness(scanned.select("_row", F.explode("free").alias("span")).withColumn("match", F.col("span.match")))
    limits = not_random_below(tested, rate)  # a row for each encoding and length class
    keys = tested.join(F.broadcast(limits), ["encoding", "length_class"], "left").where(
        F.col("p") > F.coalesce("limit", F.lit(0.0))).groupBy("_row").agg(F.collect_list("span").alias("_keys"))
    order = F.array(*map(F.lit, KINDS))
    spans = F.array_sort(
        F.concat("fixed", F.coalesce("_keys", F.filter("fixed", lambda _: F.lit(False)))),
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
            F.array_position(order, a["kind"]) - F.array_position(order, b["kind"])).cast("int"))
    return scanned.join(keys, "_row", "left").select("doc_id", spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
