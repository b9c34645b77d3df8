"""Fingerprints that follow edit distance: order min-hash in Spark expressions.

A text's k-mers are pairs of neighbouring words, numbered by occurrence so that repeats
count. A run without white space is one word for its first ``LONG_WORD`` characters and
one for each character after these, so texts in scripts that don't part words are compared
by pairs of characters. Hashes deal the numbered k-mers to 64 slots; each slot keeps its
two smallest in the order in which they stand in the text and hashes that tuple. Moved,
inserted and deleted passages change tuples, so the share of equal tuples falls with the
edits between two texts.

Everything is built from array functions. Numbers that must stay together are packed
into one bigint (hash above, word position below), because arrays of bigint sort fast.
``transform(array(x), v -> ...)[0]`` names an intermediate value, which keeps Spark from
working it out again for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm import common

PLACE = (1 << 28) - 1
HASH = ~PLACE
SLOT_BITS = 6
LONG_WORD = 24
SPACE = r" \\t\\n\\x0B\\f\\r"  # ASCII white space, escaped for a regular expression in SQL
WORD_ENDS = f"[{SPACE}]+|(?<=[^{SPACE}]{{{LONG_WORD}}})(?=[^{SPACE}])"
STEPS = ",".join(str(1 << i) for i in range(27, -1, -1))


def _with(value: str, name: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _slot(value: str) -> str:
    return f"shiftrightunsigned({value}, {64 - SLOT_BITS})"


def signature(text: str) -> Column:
    """The order min-hash of SQL expression ``text``: one int per slot in use.

    Words end at ASCII white space, or as above. An empty text counts as one empty word.
    """
    pair = f"(xxhash64(x, get(w, i + 1)) & {HASH}L) | least(i, {PLACE})"
    pairs = _with(f"split({text}, '{WORD_ENDS}')", "w", f"sort_array(transform(w, (x, i) -> {pair}))")
    # Equal pairs now stand together; a binary search counts those before each one.
    same = f"(get(s, i - r - b) & {HASH}L) = (v & {HASH}L)"
    earlier = f"aggregate(array({STEPS}), 0, (r, b) -> if({same}, r + b, r))"
    number = f"if(i > 0 AND (get(s, i - 1) & {HASH}L) = (v & {HASH}L), {earlier}, 0)"
    numbered = f"(xxhash64(v & {HASH}L, {number}) & {HASH}L) | (v & {PLACE}L)"
    dealt = _with(pairs, "s", f"sort_array(transform(s, (v, i) -> {numbered}))")
    smallest = _with(dealt, "s", f"filter(s, (v, i) -> i < 2 OR {_slot('get(s, i - 2)')} <> {_slot('v')})")
    second = "get(k, i + 1)"
    ordered = (
        f"if({_slot(second)} = {_slot('v')}, if(({second} & {PLACE}L) > (v & {PLACE}L), "
        f"xxhash64(v & {HASH}L, {second} & {HASH}L), xxhash64({second} & {HASH}L, v & {HASH}L)), xxhash64(v & {HASH}L))"
    )
    entry = f"cast((({_slot('v')} << 25) | ({ordered} & 33554431L)) AS int)"
    first = f"i = 0 OR {_slot('get(k, i - 1)')} <> {_slot('v')}"
    return F.expr(_with(smallest, "k", f"filter(transform(k, (v, i) -> if({first}, {entry}, NULL)), e -> e IS NOT NULL)"))


def likeness(a: str, b: str) -> Column:
    """The share of slots whose tuples agree, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def digits(column: str) -> Column:
    """A signature as text, eight hexadecimal digits per slot."""
    return F.array_join(F.transform(column, lambda e: F.lpad(F.lower(F.hex(e)), 8, "0")), "")


def with_next(docs: DataFrame, rows_per_range: int = 1500, most_ranges: int = 20_000) -> DataFrame:
    """Add ``range``, ``copy`` and ``next_text``: the text of the document that follows in
    descending ``doc_id``, and the first one's after the last.

    Documents are dealt to ranges of ids of about equal size, so texts move once and no
    task sees all of them. Each range also gets a ``copy`` of the document that follows
    it. Equal ids are ordered by text.
    """
    n = min(most_ranges, docs.count() // rows_per_range + 1)
    shares = [i / n for i in range(1, n)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100 * n)).first()[0] or [])) if shares else []
    steps = [1 << i for i in range(len(bounds).bit_length() - 1, -1, -1)] if bounds else []
    place = F.lit(0)
    if bounds:
        limits = f"array({','.join(f'{b}L' if b > -(2**63) else '(-9223372036854775807L - 1L)' for b in bounds)})"
        place = F.expr(f"aggregate(array({','.join(map(str, steps))}), 0, (p, s) -> if(get({limits}, p + s - 1) < doc_id, p + s, p))")
    ranged = docs.withColumn("range", place)
    heads = sorted(ranged.groupBy("range").agg(F.max("doc_id")).collect(), reverse=True)
    schema = "doc_id long, before int"
    follows = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    copies = F.broadcast(docs.sparkSession.createDataFrame(follows, schema))
    both = F.array(F.struct("range", F.lit(False).alias("copy")), F.struct(F.col("before").alias("range"), F.lit(True).alias("copy")))
    placed = (
        ranged.join(copies, "doc_id", "left")
        .select("doc_id", "text", F.explode(F.filter(both, lambda p: p["range"].isNotNull())).alias("p"))
        .select("doc_id", "text", "p.range", "p.copy")
    )
    return placed.withColumn("next_text", F.lead("text").over(in_order()))


def in_order():
    return Window.partitionBy("range").orderBy("copy", F.desc("doc_id"), "text")


def compare_with_edits(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprint every text and an edited one, whose last third is the beginning of the
    next document's text, and tell how alike they are.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. NULL texts are empty; NULL ids come last. Repeated rows
    follow one another.
    """
    lowest = F.lit(-(2**63)).cast("long")
    source = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), lowest).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    signed = with_next(source).withColumn("sig", signature("text")).withColumn("next_sig", F.lead("sig").over(in_order()))
    third = "cast(floor(char_length(text) / 3) AS int)"
    edited = F.expr(f"concat(left(text, char_length(text) - {third}), left(next_text, {third}))")
    both = signed.where("NOT copy").withColumn("edited", edited).withColumn("edited_sig", signature("edited"))
    return both.select(
        F.nullif("doc_id", lowest).alias("doc_id"), F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), digits("sig").alias("fingerprint"), digits("edited_sig").alias("edited_fingerprint"),
        likeness("sig", "edited_sig").alias("near_edited"), likeness("sig", "next_sig").alias("near_next"),
    )


def document_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit-sensitive fingerprints of every document, its edited text and its neighbour."""
    return compare_with_edits(common.load(spark, tables_dir, "documents"))
