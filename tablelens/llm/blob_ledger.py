"""Secret scans over a ledger of content-addressed texts.

Every version of a text is a blob named by its SHA-256. The ledger records which
blob was scanned with which version of which rule, and what was found. A scan
reads only blobs with a rule version that the ledger lacks, each blob once,
however many paths hold it; the findings are then joined back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tablelens.llm.storage import saved


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java pattern, and the least length of its group ``value`` (0: the match)."""

    kind: str
    version: int
    pattern: str
    value: int = 0
    least: int = 1


_BREAK = r"(?:\s|\\[nr])++"  # also as written in JSON
_LINE_END = r"""={0,2}+(?=[\x20\t]*+(?:[\r\n\\"'<]|\z))"""
#: A private key up to its END line or, without one, up to its last line of Base64.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:{_BREAK}(?:[A-Za-z0-9+/]{{40,}}+=*+|[A-Za-z0-9+/]{{16,}}+{_LINE_END}))++(?:{_BREAK}[A-Za-z0-9+/]++{_LINE_END})?+)?+)"
)
#: In the order in which spans that start together are listed.
RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("pem", 2, _PRIVATE_KEY),
    Rule("vendor", 1, r"(?:gh[pousr]_|xox[abprs]-|eyJ)[A-Za-z0-9_.-]{20,}"),
)
_DONE = "array<struct<kind:string,version:int>>"
_SPANS = "array<struct<start:int,end:int>>"


def blob_name(text: Column) -> Column:
    """The content address of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end, in code points, of a rule's matches from left to right.

    Each match is taken together with the text since the match before, so that
    the lengths add up to positions.
    """
    group = lambda k: F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({rule.pattern})"), F.lit(k))
    lengths = lambda a: F.transform(a, F.length)
    parts = F.arrays_zip(
        lengths(group(1)).alias("before"), lengths(group(2)).alias("match"), lengths(group(2 + rule.value)).alias("value")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + part["before"]
        end = begin + part["match"]
        found = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(part["value"] >= rule.least, F.concat(state["spans"], found)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, add, lambda s: s["spans"])).otherwise(start["spans"])


def scan(texts: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger rows that ``texts`` (``blob``, ``text``) adds: ``blob``, ``kind``, ``version``, ``spans``.

    ``spans`` is empty where a rule finds nothing. Append the result to the
    ledger; blobs it holds with all rule versions are not scanned again.
    """
    versions = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    todo = versions
    if ledger is not None:
        done = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).cast(_DONE).alias("done"))
        texts = texts.join(done, "blob", "left")
        todo = F.array_except(versions, F.coalesce("done", F.array().cast(_DONE)))
        texts = texts.select("blob", "text", todo.alias("todo")).where(F.size("todo") > 0)
        todo = F.any_value("todo")
    unseen = texts.groupBy("blob").agg(F.any_value("text").alias("text"), todo.alias("todo"))
    wanted = lambda r: F.exists("todo", lambda t: (t["kind"] == r.kind) & (t["version"] == r.version))
    found = [
        F.when(
            wanted(r),
            F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(F.col("text"), r).alias("spans")),
        )
        for r in rules
    ]
    return unseen.select("blob", F.explode(F.array(*found)).alias("row")).where("row IS NOT NULL").select("blob", "row.*")


def findings_by_blob(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``found``: its spans of the rules' current versions as (start, order, kind, end), sorted."""
    order = F.create_map(*[x for k, r in enumerate(rules) for x in (F.lit(f"{r.kind}:{r.version}"), F.lit(k))])
    rows = ledger.where(F.size("spans") > 0).select(
        "blob", "kind", order[F.concat_ws(":", "kind", "version")].alias("order"), F.inline("spans")
    )
    found = F.sort_array(F.collect_set(F.struct("start", "order", "kind", "end")))
    return rows.where("order IS NOT NULL").groupBy("blob").agg(found.alias("found"))


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``blob`` and ``found`` for each row of ``docs``; texts without secrets have an empty ``found``.

    ``found`` lists (start, order, kind, end) by start and then in the order of
    the rules; positions count code points and ``end`` is exclusive. NULL is an
    empty text. Rows with equal texts share one scan.
    """
    named = docs.select("doc_id", blob_name(docs["text"]).alias("blob"))
    texts = docs.select(blob_name(docs["text"]).alias("blob"), "text")
    rows = scan(texts, ledger, rules)
    if ledger is not None:
        rows = rows.unionByName(ledger.select("blob", "kind", "version", "spans"))
    found = saved(findings_by_blob(rows, rules))
    nothing = F.array().cast(found.schema["found"].dataType)
    return named.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("found", nothing).alias("found"))


def redact(docs: DataFrame, ledger: DataFrame | None = None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; overlapping secrets get one mask. Columns are unchanged."""
    texts = docs.select(blob_name(docs["text"]).alias("blob"), "text")
    rows = scan(texts, ledger)
    if ledger is not None:
        rows = rows.unionByName(ledger.select("blob", "kind", "version", "spans"))
    found = saved(findings_by_blob(rows)).select(F.col("blob").alias("_blob"), F.col("found").alias("_found"))
    joined = docs.join(found, blob_name(docs["text"]) == F.col("_blob"), "left")
    text = docs["text"]

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = F.struct(span["end"].alias("at"), F.concat(state["out"], between, F.lit(mask)).alias("out"))
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] >= state["at"], fresh).otherwise(longer)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("_found", start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    masked = F.when(F.col("_found").isNull(), text).otherwise(clean)
    return joined.select(*[masked.alias(c) if c == "text" else docs[c] for c in docs.columns])
