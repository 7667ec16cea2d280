"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the certain spans. Looser patterns propose more, on which three
labelers vote: the shape of the span, a gazetteer of known beginnings and endings, and
the words before it. Expectation maximisation over the counts of vote combinations
estimates how reliable each labeler is, and its probabilities train the classifier that
accepts or rejects the proposed spans. All text work is SQL functions on columns.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.llm.storage import read, stage

KINDS = ("email", "ip", "card", "phone")
# Repetitions are grouped by 500 in atomic groups, and runs may start only where one begins, so
# that very long runs neither exhaust the stack nor are scanned again from each character.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?>(?:\.[A-Za-z0-9-]++){1,500})+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?>(?:[\x20-]?[0-9]){1,500})+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64}\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]{2,63}){1,4}",
    "card": r"(?<![0-9+-])[0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
}
#: Common e-mail endings, card issuers' first digits, and area codes of fictitious or free numbers.
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|info|de|fr|es|uk)$",
    "card": r"^(4|5[1-5]|34|37|6011|65)",
    "phone": r"^\(?(800|888|877|866|855|844|833)|555[\x20.-]",
}
CONTEXT = {
    "email": r"(?i)(mail|contact|write|correo|courriel|kontakt)",
    "card": r"(?i)(card|visa|credit|karte|carte|tarjeta)",
    "phone": r"(?i)(phone|tel|call|fax|mobile|tél|llame|anruf)",
}
SHAPE = {"email": r"(?i)dot", "card": r"^\S+\x20\S+\x20\S+\x20\S+$|^\S+$", "phone": r"^\([0-9]{3}\)|^[0-9]{3}([.-])[0-9]{3}\1"}
_CONTEXT_CHARS = 40


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as array of (start, end, found, before); offsets in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,found:string,before:string>>)")

    def step(state, x):
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["found"])
        span = F.struct(start.alias("start"), end.alias("end"), x["found"].alias("found"),
                        F.right(x["gap"], F.lit(_CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    matched = F.filter(pairs, lambda x: x["found"].isNotNull())
    walked = F.aggregate(matched, F.struct(F.lit(0).alias("at"), empty.alias("out")), step, lambda s: s["out"])
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
            "^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that a span with each combination of votes is real, by expectation maximisation.

    Labelers are taken as independent given the truth; each starts as right four times in five.
    """
    if not counts:
        return {}
    m = len(next(iter(counts)))
    share, hit, false = 0.5, [0.8] * m, [0.2] * m
    real: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in product((0, 1), repeat=m):
            yes, no = share, 1 - share
            for v, h, f in zip(votes, hit, false):
                yes, no = yes * (h if v else 1 - h), no * (f if v else 1 - f)
            real[votes] = yes / (yes + no)
        total = sum(counts.values())
        positive = sum(n * real[v] for v, n in counts.items())
        share = (positive + 1) / (total + 2)
        hit = [(sum(n * real[v] * v[k] for v, n in counts.items()) + 4) / (positive + 5) for k in range(m)]
        false = [(sum(n * (1 - real[v]) * v[k] for v, n in counts.items()) + 1) / (total - positive + 5) for k in range(m)]
    return real


def train_classifier(counts: dict[tuple, int]) -> dict[tuple, float]:
    """Probability for each (votes, length class) of one kind's spans, from the counts of both.

    The vote probabilities serve as soft labels of a naive Bayes classifier whose
    second feature is the length class.
    """
    votes: dict[tuple[int, ...], int] = {}
    for (v, _), n in counts.items():
        votes[v] = votes.get(v, 0) + n
    real = reliabilities(votes)
    yes = sum(n * real[v] for (v, _), n in counts.items())
    no = sum(counts.values()) - yes
    out = {}
    for v, size in counts:
        a = (sum(n * real[u] for (u, s), n in counts.items() if s == size) + 1) / (yes + 4)
        b = (sum(n * (1 - real[u]) for (u, s), n in counts.items() if s == size) + 1) / (no + 4)
        out[v, size] = real[v] * a / (real[v] * a + (1 - real[v]) * b)
    return out


def _votes(kind: str, s: Column) -> tuple[Column, ...]:
    return tuple(F.when(c, 1).otherwise(0) for c in (
        s["found"].rlike(SHAPE[kind]), s["found"].rlike(GAZETTEER[kind]), s["before"].rlike(CONTEXT[kind])))


def _features(kind: str, s: Column) -> Column:
    """Votes and length class as one short text, such as ``101:2``; 32 values at most."""
    return F.concat(*[v.cast("string") for v in _votes(kind, s)], F.lit(":"),
                    F.least(F.floor((s["end"] - s["start"]) / 10), F.lit(3)).cast("string"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added) for every row of ``docs``: arrays of (start, place, kind, end).

    ``base`` holds the spans of the strict patterns that pass their checks; ``added`` the
    accepted ones of the loose patterns that overlap no base span. ``place`` is the
    kind's rank in ``KINDS``. Null counts as empty text and has no spans. Rows that
    repeat a doc_id are each searched. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))

    def spans(found: Column, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("place"),
                                                     F.lit(kind).alias("kind"), s["end"].alias("end")))

    def certain(kind: str) -> Column:
        return spans(F.filter(find_spans(text, STRICT[kind]), lambda s: _valid(kind, s["found"])), kind)

    def proposals(kind: str) -> Column:
        return F.transform(find_spans(text, LOOSE[kind]), lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("place"), F.lit(kind).alias("kind"),
            s["end"].alias("end"), _features(kind, s).alias("features")))

    strict, loose = F.concat(*map(certain, KINDS)), F.concat(*map(proposals, LOOSE))
    found = stage(docs.select("doc_id", F.array_sort(strict).alias("base"), loose.alias("loose")), "personal-spans")
    new = F.filter("loose", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    proposed = found.select("doc_id", "base", new.alias("loose"))
    counts: dict[str, dict[tuple, int]] = {}
    for r in proposed.select(F.explode("loose").alias("s")).groupBy("s.kind", "s.features").count().collect():
        votes, size = r["features"].split(":")
        counts.setdefault(r["kind"], {})[tuple(map(int, votes)), size] = r["count"]
    accepted = [f"{kind} {''.join(map(str, v))}:{size}" for kind, c in counts.items()
                for (v, size), p in train_classifier(c).items() if p >= 0.5]
    return proposed.select("doc_id", "base", F.transform(
        F.filter("loose", lambda s: F.concat_ws(" ", s["kind"], s["features"]).isin(accepted)),
        lambda s: F.struct(s["start"], s["place"], s["kind"], s["end"])).cast(found.schema["base"].dataType).alias("added"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the certain ones."""
    found = personal_spans(read(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _written(F.concat("base", "added")).alias("spans"))
