"""Finding credentials, and linking the parts of multipart ones.

Assignments to password-like names, access identifiers and long hex values are
reported wherever they stand. A random-looking value or a service address
alone is weak evidence; it is reported only if the complementary parts, an
access identifier among them, stand within a scope of nearby text. Parts are
linked by an interval join: rows are matched on scope-sized stretches of the
text, then on the true distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.tables import stored

#: Base kinds in order of report, with pattern, the group whose length counts, and the least length.
BASE = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Shorter runs would be dropped anyway: a match always takes in a whole run.
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Weak kinds: a value with capitals, small letters and digits, and an address.
WEAK = [
    ("value", r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{20,}={0,2}"),
    ("endpoint", r"https?://[A-Za-z0-9._~:/?#@!$&*+,;=%-]+"),
]
#: Characters between parts that still belong together.
SCOPE = 400


def _bound(value: Column, use) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Array of (start, rank, end, kind) of the leftmost non-overlapping matches,
    in code points, without those whose group is shorter than `least`.

    The pieces between the matches and the matches themselves add up to the
    positions.
    """
    whole = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    sized = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1)) if group else whole
    parts = F.zip_with(F.zip_with(F.split(text, pattern, -1), whole, lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"))),
                       sized, lambda p, g: F.struct(p["gap"].alias("gap"), p["size"].alias("size"), F.length(g).alias("own")))
    rank = next((i for i, b in enumerate([*BASE, *WEAK]) if b[0] == kind), 9)
    entry = lambda start, end: F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    def walk(parts: Column, at: Column) -> Column:
        return F.aggregate(
            parts, F.struct(at.cast("int").alias("at"), none.alias("out")),
            lambda acc, p: F.struct((acc["at"] + p["gap"] + p["size"]).alias("at"),
                                    F.when(p["own"] >= least, F.concat(acc["out"], F.array(entry(acc["at"] + p["gap"], acc["at"] + p["gap"] + p["size"]))))
                                    .otherwise(acc["out"]).alias("out")),
            lambda acc: acc["out"])

    # Adding to an array copies it. In runs of about the square root of their
    # number, even very many matches copy only short arrays.
    def in_runs(parts: Column) -> Column:
        run = F.ceil(F.sqrt(F.size(parts))).cast("int")
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / run).cast("int")), lambda i: F.slice(parts, i * run + 1, run))
        length = lambda r: F.aggregate(r, F.lit(0), lambda n, p: n + p["gap"] + p["size"])
        starts = lambda all_runs: F.aggregate(all_runs, F.array(F.lit(0)), lambda s, r: F.concat(s, F.array(F.element_at(s, -1) + length(r))))
        return F.flatten(_bound(runs, lambda r: F.zip_with(r, F.slice(starts(r), 1, F.size(r)), walk)))

    walked = _bound(F.filter(parts, lambda p: p["size"].isNotNull()), in_runs)
    return F.when(text.rlike(pattern), walked).otherwise(none)


def _linked(rows: DataFrame, scope: int) -> DataFrame:
    """(row, linked): weak parts with all complementary parts within scope."""
    stretch = lambda at: F.floor(at / scope)
    access = (rows.select("row", F.explode(F.filter("base", lambda s: s["kind"] == "access")).alias("a"))
              .select("row", "a.start", "a.end"))
    weak = rows.select("row", F.explode("weak").alias("w")).select("row", "w").withColumn("stretch", stretch(F.col("w.start")))
    near = access.select("row", F.col("start").alias("a_start"), F.col("end").alias("a_end"),
                         F.explode(F.sequence(stretch(F.col("start")) - 1, stretch(F.col("end")) + 1)).alias("stretch"))
    close = (F.col("w.start") <= F.col("a_end") + scope) & (F.col("w.end") >= F.col("a_start") - scope)
    pairs = weak.join(near, ["row", "stretch"]).where(close)
    # Per access identifier: a value completes it; addresses count beside a value.
    whole = pairs.where("w.kind = 'value'").select("row", "a_start").distinct()
    kept = pairs.join(whole, ["row", "a_start"], "left_semi")
    return kept.select("row", "w").distinct().groupBy("row").agg(F.collect_list("w").alias("linked"))


def _text(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per input row: doc_id, n_assign, n_access, n_hex, base_spans, spans.

    Spans read kind:start:end, by start, then kind in the order given, joined
    by commas. Null counts as empty and has no spans; repeated rows stay apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.select("doc_id", text.alias("text"))
    base = F.array_sort(F.concat(*[spans(F.col("text"), p, k, g, n) for k, p, g, n in BASE]))
    weak = F.when(F.col("text").contains("AKIA"), F.concat(*[spans(F.col("text"), p, k) for k, p in WEAK]))
    found = stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", base.alias("base"), weak.alias("weak")), "secret-spans")
    every = found.join(_linked(found, scope), "row", "left")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    # A weak value inside an assignment or identifier is already reported.
    new = F.filter(F.coalesce("linked", F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")),
                   lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    return every.select("doc_id", *[count(k) for k, *_ in BASE], _text(F.col("base")).alias("base_spans"),
                        _text(F.array_sort(F.concat("base", new))).alias("spans"))
