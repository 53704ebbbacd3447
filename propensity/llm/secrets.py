"""Secrets in texts, and which of them look live.

Patterns find candidates: assignments to password-like names, cloud access keys,
long hexadecimal runs and other opaque strings. One candidate alone doesn't tell a
real credential from an example that everybody copies. So the hashes of all
candidates are counted over the whole corpus: by how many repositories and by how
many owners hold them. A value that several owners hold is a copied example; one
that stays with its owner looks live. Everything is Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.storage import new_run_dir

#: Pattern of each kind, the group that holds the secret itself, and its least length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Other strings of 20 or more characters that hold letters and digits, as random keys do.
OPAQUE = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}",
    0,
    20,
)
#: A value that this many owners hold is a copied example.
EXAMPLE_OWNERS = 3

SPAN = "array<struct<start:int,order:int,end:int,kind:string,hash:bigint>>"


def spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Where ``pattern`` matches, leftmost first and without overlap, as code points; shorter secrets are dropped.

    The text between matches and the matches themselves, laid end to end, give the positions.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda x: F.length(x)).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x)).alias("size"),
        F.transform(values, lambda x: F.length(x)).alias("length"),
        F.transform(values, lambda x: F.xxhash64(x)).alias("hash"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        new = F.array(
            F.struct(
                begin.alias("start"),
                F.lit(order).alias("order"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                part["hash"].alias("hash"),
            )
        )
        found = F.when(part["length"] >= least, F.concat(state["found"], new.cast(SPAN))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s["found"])).otherwise(
        F.array().cast(SPAN)
    )


def scan_secrets(
    documents: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = EXAMPLE_OWNERS
) -> DataFrame:
    """``(doc_id, version, secrets)`` for every row of ``documents``; ``version`` is a hash of its text.

    ``secrets`` lists every match of ``PATTERNS`` and those opaque strings that look
    live, by start: kind, start, end (exclusive, in code points) and ``example``,
    true if several owners hold the value. Null texts count as empty, null owners
    and repositories aren't counted, and rows that repeat each get the same list.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        F.concat(*[spans(text, kind, i, *rule) for i, (kind, rule) in enumerate(PATTERNS.items())]).alias("base"),
        spans(text, "opaque", len(PATTERNS), *OPAQUE).alias("opaque"),
    )
    inside = F.filter(
        "opaque", lambda o: ~F.exists("base", lambda b: (b["start"] <= o["end"]) & (o["start"] <= b["end"]))
    )
    found = found.select("doc_id", "version", "repository", "owner", F.concat("base", inside).alias("spans"))
    path = new_run_dir(documents.sparkSession, "secret_candidates")
    found.write.parquet(path)  # read twice below; it holds no texts
    found = documents.sparkSession.read.parquet(path)

    held = found.select("doc_id", "version", "repository", "owner", F.explode("spans.hash").alias("hash"))
    copied = (
        held.groupBy("hash")
        .agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
        .where((F.col("owners") >= example_owners) & (F.col("repositories") >= example_owners))
        .select("hash")
    )
    examples = held.join(copied, "hash").groupBy("doc_id", "version").agg(F.collect_set("hash").alias("examples"))
    examples = examples.select(F.col("doc_id").alias("id"), F.col("version").alias("of"), "examples")
    judged = found.join(examples, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
    marked = F.transform(
        F.array_sort("spans"),
        lambda s: F.struct(
            s["kind"].alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.coalesce(F.array_contains("examples", s["hash"]), F.lit(False)).alias("example"),
        ),
    )
    return judged.select(
        "doc_id", "version", F.filter(marked, lambda s: (s["kind"] != "opaque") | ~s["example"]).alias("secrets")
    )


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every live-looking secret replaced by ``mark``; copied examples stay readable.

    All rows and columns stay. ``n_chars``, if there is one, follows the new text.
    """
    live = F.filter("secrets", lambda s: ~s["example"])
    found = (
        scan_secrets(documents)
        .select(F.col("doc_id").alias("secret_id"), F.col("version").alias("secret_version"), live.alias("live"))
        .where(F.size("live") > 0)
        .distinct()
    )
    outer = F.filter(
        "live",
        lambda s: ~F.exists(
            "live",
            lambda o: (o["start"] <= s["start"]) & (o["end"] >= s["end"]) & (o["end"] - o["start"] > s["end"] - s["start"]),
        ),
    )
    # From the last span to the first, so that earlier positions stay right.
    start = F.struct(F.col("text").alias("text"), F.length("text").alias("limit"))
    cleaned = F.aggregate(
        F.reverse(outer),
        start,
        lambda state, s: F.struct(
            F.concat(
                F.substring(state["text"], F.lit(1), s["start"]),
                F.lit(mark),
                F.substring(state["text"], F.least(s["end"], state["limit"]) + 1, F.length(state["text"])),
            ).alias("text"),
            s["start"].alias("limit"),
        ),
        lambda state: state["text"],
    )
    # The whole row travels as one column, so that its columns may have any names.
    rows = documents.select(F.struct(*documents.columns).alias("document"), "doc_id", "text")
    same = F.col("doc_id").eqNullSafe(F.col("secret_id")) & (F.xxhash64("text") == F.col("secret_version"))
    text = F.when(F.col("live").isNull(), F.col("text")).otherwise(cleaned)
    joined = rows.join(found, same, "left").select("document", "live", text.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col("live").isNull(), F.col("document.n_chars")).otherwise(F.length("text"))
    return joined.select(*[changed.get(c, F.col("document").getField(c)).alias(c) for c in documents.columns])
