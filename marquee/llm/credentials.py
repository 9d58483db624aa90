"""Secrets in texts, with credentials linked from their parts. Built-in expressions only.

Strong finds stand alone: assignments to a password-like name, cloud access
identifiers, and long hexadecimal strings. Weak ones say little by themselves:
a random-looking string, an account name, a service address. They are joined
with the other parts around them, and reported only if a complementary part
lies in the same scope, as a secret needs an identifier or an endpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Strong kinds in the order in which they are reported: pattern and role.
STRONG = {
    "assign": (ASSIGNMENT, "secret"),
    "access": (r"AKIA[A-Z0-9]{12,}", "identifier"),
    "hex": (r"[0-9a-f]{32,}", "secret"),
}
WEAK = {
    # Twenty or more characters of a key alphabet; mixed classes are asked for below.
    "key": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}", "secret"),
    "account": (r"""(?i:(?:client|account|app|user|access_key)_?(?:id|name))["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""",
                "identifier"),
    "endpoint": (r"""(?:https?|ftps?|ssh|s3|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+""",
                 "endpoint"),
}
KINDS = [*STRONG, *WEAK]
# What every match contains. Most texts lack it, which is quickly seen.
NEEDS = {"assign": "[:=]", "access": "AKIA", "key": "[0-9]", "account": "[:=]", "endpoint": "://"}
# How far the parts of one credential may lie from each other, in characters.
SCOPE = 400


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern as (start, rank, end), in code points from 0, end exclusive.

    Each is located from the end of the one before: an equal string in between
    would have matched there.
    """
    def add(state: Column, match: Column) -> Column:
        start = F.position(match, text, state["at"])
        end = start + F.length(match)
        span = F.struct((start - 1).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(_accepted(kind, match), F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int>>)")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if kind in NEEDS:
        found = F.when(text.rlike(NEEDS[kind]), found).otherwise(F.expr("cast(array() as array<string>)"))
    return F.aggregate(found, F.struct(F.lit(1).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def _accepted(kind: str, match: Column) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 8
    if kind == "key":
        return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
    return F.lit(True)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Finds secrets in every whole text.

    Returns one row per row of `docs`: the id and `spans`, an array of
    (kind, start, end) by start, then kind: the strong finds, and the weak ones
    that have a complementary part within `scope` characters and don't overlap
    a strong find. Positions are code points from 0, the end is exclusive. A
    null text counts as empty; rows that repeat an id are searched one by one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    strong = F.array_sort(F.concat(*[_spans(whole, kind, pattern) for kind, (pattern, _) in STRONG.items()]))
    weak = F.concat(*[_spans(whole, kind, pattern) for kind, (pattern, _) in WEAK.items()])
    found = stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.col(doc_id).alias("_id"),
                               strong.alias("_strong"), weak.alias("_weak")), "secrets")
    parts = _parts(found, "_strong", False).union(_parts(found.where("size(_weak) > 0"), "_weak", True))
    linked = (_complemented(parts, scope).groupBy("_row")
              .agg(F.collect_set(F.struct("start", "rank", "end")).alias("_linked")))
    spans = F.when(F.col("_linked").isNull(), F.col("_strong")).otherwise(F.array_sort(F.concat("_strong", F.filter(
        "_linked", lambda w: ~F.exists("_strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))))))
    names = F.array(*[F.lit(k) for k in KINDS])
    return found.join(linked, "_row", "left").select(F.col("_id").alias(doc_id), F.transform(spans, lambda s: F.struct(
        F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def _parts(found: DataFrame, column: str, weak: bool) -> DataFrame:
    roles = F.array(*[F.lit(role) for _, role in [*STRONG.values(), *WEAK.values()]])
    return (found.select("_row", F.explode(column).alias("s")).select("_row", "s.*")
            .withColumn("role", F.get(roles, F.col("rank"))).withColumn("weak", F.lit(weak)))


def _complemented(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts with a part of another role within `scope`, one of the two being a secret.

    An interval join: texts are cut into stretches as long as the scope. A weak
    part is entered in every one that it touches, and looks there for parts
    that touch the same or an adjacent one. It is a semi-join, so no pairs are
    made; a weak part is returned once for each stretch with a complement.
    """
    weak = parts.where("weak").withColumn(
        "stretch", F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))))
    other = parts.select(
        F.col("_row").alias("_other_row"), F.col("start").alias("_from"), F.col("end").alias("_to"), F.col("role").alias("_role"),
        F.explode(F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("end") / scope) + 1)).alias("_stretch"))
    near = (F.col("_from") <= F.col("end") + scope) & (F.col("start") <= F.col("_to") + scope)
    complementary = (F.col("role") != F.col("_role")) & ((F.col("role") == "secret") | (F.col("_role") == "secret"))
    return weak.join(other, (F.col("_row") == F.col("_other_row")) & (F.col("stretch") == F.col("_stretch"))
                     & near & complementary, "left_semi")
