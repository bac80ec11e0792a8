"""Secrets in texts: assigned passwords and tokens, access identifiers, long hexadecimal keys, and credentials in parts.

A random-looking string, a user name or a server address alone proves little.
Where a secret stands close to an identifier or an endpoint, they make up a
credential, and all its parts are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearlytics.llm.common import stored, text_key

_IS = r"""["']?\x20*[:=]\x20*["']?"""
#: The patterns of each kind, in the order in which spans with the same start are listed. The first three
#: count by themselves, the others only as part of a credential.
PATTERNS = {
    "assign": rf"(?i)(password|passwd|secret|token|api_?key){_IS}([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "identifier": rf"(?i)(access_?key_?id|client_?id|account_?name|user_?name|user|login){_IS}[A-Za-z0-9@._-]{{3,}}",
    "endpoint": rf"(?i)(endpoint|server|host_?name|host|database_?url|base_?url){_IS}[A-Za-z0-9:/@._-]{{4,}}",
    "key": r"[A-Za-z0-9+/_-]{24,}={0,2}",
}
KINDS = tuple(PATTERNS)
BASE_KINDS = KINDS[:3]
SECRET_KINDS = ("assign", "hex", "key")
#: Characters that an assigned value has at least.
ASSIGNED = 6
#: Code points between a secret and what belongs to it, at most.
REACH = 200


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row of ``docs``; positions count code points.

    Within a kind, spans are the leftmost matches that don't overlap; one that
    is too short is skipped as a whole.  A ``key`` is a long string with
    digits, capital and small letters.  Keys, identifiers and endpoints are
    reported only if the other half of a credential stands within ``reach``:
    an identifier or endpoint for a key, any secret for the other two.

    Spans are ordered by start, then kind.  Null and empty texts have none.
    Rows that repeat an id have the spans of their own texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    matches = F.array(*[F.struct(F.lit(kind).alias("kind"), _matches(text, kind).alias("steps")) for kind in KINDS])
    read = stored(docs.select(
        F.col(id_col).alias("doc_id"), text_key(text).alias("text_key"),
        F.filter(matches, lambda m: F.exists(m["steps"], lambda step: step["valid"])).alias("found")))
    any_found = F.size("found") > 0
    spans = stored(_spans(read.where(any_found).dropDuplicates(["doc_id", "text_key"])))
    reported = spans.where(F.col("kind").isin(*BASE_KINDS)).unionByName(_parts_of_credentials(spans, reach))
    lists = _lists(reported)
    rows = read.where(any_found).select("doc_id", "text_key").alias("r").join(
        lists.alias("l"), F.expr("r.doc_id <=> l.doc_id AND r.text_key = l.text_key"), "left")
    none = F.array().cast(lists.schema["spans"].dataType)
    return rows.select("r.doc_id", F.coalesce("spans", none).alias("spans")).unionByName(
        read.where(~any_found).select("doc_id", none.alias("spans")))


def _matches(text: Column, kind: str) -> Column:
    """Each match's length, the gap before it, and whether it is valid; null if there is none."""
    pattern = PATTERNS[kind]

    def valid(match: Column) -> Column:
        if kind == "assign":
            return F.length(F.regexp_extract(match, pattern, 2)) >= ASSIGNED
        if kind == "key":
            return match.rlike("[0-9]") & match.rlike("[A-Z]") & match.rlike("[a-z]")
        return F.lit(True)

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # A text splits at its matches, which leaves what stands before, between and after them.
    gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(hits))
    return F.when(text.rlike(pattern), F.zip_with(gaps, hits, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("length"), valid(hit).alias("valid"))))


def _spans(found: DataFrame) -> DataFrame:
    """The valid matches with their positions; parts of credentials only for texts that have both halves."""
    kinds = F.transform("found", lambda m: m["kind"])
    secrets, others = ([F.lit(k) for k in KINDS if (k in SECRET_KINDS) == secret] for secret in (True, False))
    halves = F.arrays_overlap(kinds, F.array(*secrets)) & F.arrays_overlap(kinds, F.array(*others))
    matches = found.select("doc_id", "text_key", F.explode(
        F.filter("found", lambda m: m["kind"].isin(*BASE_KINDS) | halves)).alias("of")).select(
        "doc_id", "text_key", "of.kind", F.posexplode("of.steps").alias("n", "step"))
    so_far = Window.partitionBy("doc_id", "text_key", "kind").orderBy("n")
    end = F.sum(F.col("step.gap") + F.col("step.length")).over(so_far)
    return matches.withColumn("end", end).where("step.valid").select(
        "doc_id", "text_key", "kind", (F.col("end") - F.col("step.length")).alias("start"), "end")


def _parts_of_credentials(spans: DataFrame, reach: int) -> DataFrame:
    """The keys, identifiers and endpoints that have their other half within reach.

    Both sides are dealt to cells of ``reach`` code points, so only spans that
    share a cell are compared.
    """
    def cells(before: Column, after: Column) -> Column:
        return F.explode(F.sequence(F.floor(before / reach), F.floor(after / reach)))

    secret = F.col("kind").isin(*SECRET_KINDS)
    weak = spans.where(~F.col("kind").isin(*BASE_KINDS)).withColumns(
        {"secret": secret, "cell": cells(F.col("start") - reach, F.col("end") + reach)})
    near = spans.select("doc_id", "text_key", "start", "end", secret.alias("secret"), cells(F.col("start"), F.col("end")).alias("cell"))
    linked = F.expr(f"""w.doc_id <=> n.doc_id AND w.text_key = n.text_key AND w.cell = n.cell AND w.secret <> n.secret
                        AND n.start <= w.end + {reach} AND w.start <= n.end + {reach}""")
    return weak.alias("w").join(near.alias("n"), linked, "left_semi").select(spans.columns).distinct()


def _lists(spans: DataFrame) -> DataFrame:
    """The ordered spans of each text."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end")))
    return spans.groupBy("doc_id", "text_key").agg(listed.alias("spans")).withColumn(
        "spans", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
