"""Personal data in texts: four kinds by pattern, and further identifiers by learned contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by regular expressions
and checks. They are the seeds of a bootstrap, as are long strings of letters and digits, which are
mostly keys: the words before a seed are a lexical context, other identifier-like strings in the
same contexts may be personal too. Contexts and instances form a graph. A context is as trustworthy
as the instances it holds, an instance as the best of its contexts; both are scored in turn, and
what trusted contexts introduce is reported as kind ``id``.

Everything is DataFrame expressions and joins. Where a match lies is a running sum over the lengths
of all matches before it and the gaps between them, so that texts with very many are no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowlink.llm.common import broadcast_small, keep, read_texts

KINDS = ("email", "ip", "card", "phone")
LEARNED = "id"
# The quantifiers that never give back (++) and the look-behinds keep long runs of one character
# class linear; they do not change what is matched.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
              r"(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # letters and digits, at least six, with a digit among them
    LEARNED: r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{6,}+",
}
#: Characters before an instance in which its last CONTEXT_WORDS words are looked for.
CONTEXT_CHARS, CONTEXT_WORDS = 60, 2
#: Scoring rounds, weight of doubt in a context, and the score from which a context is trusted.
ROUNDS, DOUBT, TRUST = 3, 2.0, 0.5
#: From this length on, an identifier-like string with a letter is a seed.
SEED_LETTERS = 32
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double."""
    digits = F.reverse(_digits(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(n.between(12, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, rank: int) -> Column:
    """All matches of one kind in order, each with the gap before it, measured in code points and
    bytes; the last one, without value, holds the rest of the text."""
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), lambda gap: F.struct(
        F.length(gap).alias("gap"), F.octet_length(gap).alias("gap_bytes"),
        F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")))
    values = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    joined = F.transform(
        F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("g"), value.alias("value"))),
        lambda m, k: F.struct(F.lit(rank).alias("kind"), k.alias("pos"), m["g"]["gap"].alias("gap"),
                              m["g"]["gap_bytes"].alias("gap_bytes"), m["g"]["before"].alias("before"),
                              m["value"].alias("value")))
    has = text.contains("@") if kind == "email" else text.rlike(PATTERNS[kind])
    return F.when(has, joined).otherwise(F.array())


def find_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents (row, doc_id, text_hash), and their spans (row, kind, start, end, value,
    context, and first_byte, last_byte).

    Spans of kind LEARNED are candidates; those that overlap a span found by pattern are left out.
    """
    text = F.coalesce("text", F.lit(""))
    # only the matches are kept, not the texts
    rows = keep(docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.concat(*[
        _matches(text, kind, rank) for rank, kind in enumerate((*KINDS, LEARNED))]).alias("matches"))
        .withColumn("row", F.monotonically_increasing_id()))
    so_far = Window.partitionBy("row", "kind").orderBy("pos")
    value = F.col("value")
    valid = F.lit(True)
    for rank, kind in enumerate(KINDS):
        valid = F.when(F.col("kind") == rank, _valid(kind, value)).otherwise(valid)
    words = F.regexp_extract_all(F.lower("before"), F.lit(rf"\S+(?:\s+\S+){{0,{CONTEXT_WORDS - 1}}}\s*$"),
                                 F.lit(0))
    spans = (rows.select("row", F.explode("matches").alias("m")).select("row", "m.*")
             .where(value.isNotNull())
             .withColumn("end", F.sum(F.col("gap") + F.length(value)).over(so_far).cast("int"))
             .withColumn("last_byte", F.sum(F.col("gap_bytes") + F.octet_length(value))
                         .over(so_far).cast("int"))
             .where(valid)
             .select("row", "kind", (F.col("end") - F.length(value)).alias("start"), "end", "value",
                     F.regexp_replace(F.trim(F.coalesce(F.try_element_at(words, F.lit(1)), F.lit(""))),
                                      r"\s+", " ").alias("context"),
                     (F.col("last_byte") - F.octet_length(value)).alias("first_byte"), "last_byte"))
    # how far patterns reach that start before a candidate, and where the next one starts
    base = F.col("kind") < len(KINDS)
    place = Window.partitionBy("row")
    reach = F.max(F.when(base, F.col("end"))).over(place.orderBy("start"))
    following = F.min(F.when(base, F.col("start"))).over(place.orderBy(F.desc("start")))
    spans = (spans.withColumn("reach", reach).withColumn("following", following)
             .where(base | (F.coalesce(F.col("reach") <= F.col("start"), F.lit(True))
                            & F.coalesce(F.col("following") >= F.col("end"), F.lit(True)))))
    return rows.drop("matches"), keep(spans.drop("reach", "following"))


def trusted_contexts(edges: DataFrame) -> DataFrame:
    """Contexts that mostly hold personal data, from edges (context, value, seed: boolean).

    Each round scores a context by the sum of its instances' scores over their number plus DOUBT,
    and an instance by its best context; seeds keep 1. Equal edges count once.
    """
    edges = keep(edges.where("context <> ''").groupBy("context", "value")
                 .agg(F.max("seed").cast("double").alias("seed")))
    score = F.sum("score") / (F.count("*") + DOUBT)
    contexts = edges.groupBy("context").agg(
        (F.sum("seed") / (F.count("*") + DOUBT)).alias("trust"))
    for _ in range(ROUNDS - 1):
        values = (edges.join(contexts, "context").groupBy("value")
                  .agg(F.greatest(F.max("seed"), F.max("trust")).alias("score")))
        contexts = keep(edges.join(values, "value").groupBy("context").agg(score.alias("trust")))
    return contexts.where(F.col("trust") >= TRUST)


def confirmed_spans(spans: DataFrame) -> DataFrame:
    """The spans found by pattern, and of the candidates those that trusted contexts introduce."""
    base = F.col("kind") < len(KINDS)
    seed = base | ((F.length("value") >= SEED_LETTERS) & F.col("value").rlike("[A-Za-z]"))
    trusted = trusted_contexts(spans.select("context", "value", seed.alias("seed")))
    return spans.where(base).union(
        spans.where(~base).join(trusted.select("context"), "context", "left_semi")
        .select(*spans.columns))


def _join_by_document(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Left join on doc_id and text_hash, in which a missing doc_id equals another."""
    found = found.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same = [F.col("doc_id").eqNullSafe(F.col("_doc_id")), F.col("text_hash") == F.col("_text_hash")]
    return docs.join(found, same, "left").drop("_doc_id", "_text_hash")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of every text (doc_id, text): doc_id, text_hash, base and learned.

    ``base`` holds the spans found by pattern, ordered by start, then kind; ``learned`` those that
    trusted contexts introduce, never overlapping the former. A null text has none. Repeated rows
    give repeated results. Other columns are ignored.
    """
    rows, spans = find_spans(docs)
    span = F.struct("start", "kind", "end", "value")
    base = F.col("kind") < len(KINDS)
    found = confirmed_spans(spans).groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(base, span))).alias("base"),
        F.sort_array(F.collect_list(F.when(~base, span))).alias("learned"))
    none = F.array().cast(SPAN)
    return rows.join(found, "row", "left").select(
        "doc_id", "text_hash", F.coalesce("base", none).alias("base"),
        F.coalesce("learned", none).alias("learned"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in (*KINDS, LEARNED)])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets, as ``[email]``.

    Where spans overlap, the first is replaced and the rest of a later one goes with it. All
    columns are kept; a null text stays null.
    """
    rows, spans = find_spans(docs)
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(
        Window.unboundedPreceding, -1)
    done = F.coalesce(F.max("last_byte").over(before), F.lit(0))
    names = F.array(*[F.lit(f"[{kind}]") for kind in (*KINDS, LEARNED)])
    # what stays before each span, and what it becomes; the text goes on after the last byte
    cuts = (confirmed_spans(spans).withColumn("done", done).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(
            "start", "kind", "done", F.greatest(F.col("first_byte") - F.col("done"), F.lit(0))
            .alias("size"), F.when(F.col("first_byte") >= F.col("done"), names[F.col("kind")])
            .otherwise("").alias("name")))).alias("_cuts"), F.max("last_byte").alias("_rest"))
        .join(rows, "row").drop("row").dropDuplicates(["doc_id", "text_hash"]))

    def cut(data: Column) -> Column:
        kept = F.transform("_cuts", lambda c: F.concat(
            F.substring(data, c["done"] + 1, c["size"]).cast("string"), c["name"]))
        return F.concat(F.array_join(kept, ""),
                        F.substring(data, F.col("_rest") + 1, F.octet_length(data)).cast("string"))

    # as the only element of an array, the bytes are made once and not again for each cut
    clean = F.transform(F.array(F.col("text").cast("binary")), cut)[0]
    joined = _join_by_document(
        docs.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit("")))),
        broadcast_small(keep(cuts), 200_000))
    return joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(clean)
                             ).select(*docs.columns)


def list_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document.

    Returns doc_id; n_email, n_ip, n_card, n_phone (found by pattern); base_sha256, a digest of
    these spans; spans, all of them with the learned ones; and n_learned.
    """
    found = find_personal_data(read_texts(spark, source_dir))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rank))).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "learned"))).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"))
