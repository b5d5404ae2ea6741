"""Personal data in texts: fixed patterns plus spans found by weak supervision.

Four kinds (email, ip, card, phone) have exact patterns and are always reported. Looser
candidates (access secrets, local phone numbers) are judged: three labelers, by shape, by
gazetteers of key issuers and field names, and by the characters before, vote on every
span. Expectation-maximisation over the counts of equal votes estimates how reliable each
labeler is, and its soft labels train a naive Bayes classifier over the span's features.
A labeler's yes never counts against a span.

Everything runs as column expressions; the driver sees one count per combination of
votes and features, a few thousand rows at most whatever the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run is tried only from its start or from the end of the match before: whether it
# matches doesn't depend on where in the run it begins. Possessive quantifiers keep very
# long matches from exhausting the stack.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+().-])(?<![0-9+)] )\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{20,}+",
}
BASE = ("email", "ip", "card", "phone")
KINDS = tuple(PATTERNS)

_MAY_HOLD = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "local_phone": "[0-9]", "secret": "[0-9]"}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_SHAPES = {
    "local_phone": r"^\(?[2-9]",
    "secret": r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|[0-9A-Z]{20,}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_+/-]{24,})$",
}
#: How access keys of well-known issuers begin.
KEY_ISSUERS = ("AKIA", "ASIA", "AIza", "eyJ", "gho_", "ghp_", "ghs_", "github_pat_", "glpat-", "hf_", "npm_", "pk_live_", "pypi-",
               "sk-", "sk_live_", "sk_test_", "whsec_", "xoxb-", "xoxp-")
#: What the field before a span may be called, in English, French, German and Spanish.
FIELDS = {
    "local_phone": ("appel", "call", "cell", "dial", "fax", "handy", "hotline", "llame", "mobil", "mobile", "móvil", "office", "phone",
                    "portable", "rufnummer", "sms", "tel", "telefon", "telephone", "téléphone", "teléfono", "text", "whatsapp"),
    "secret": ("apikey", "auth", "authorization", "bearer", "clave", "contraseña", "credential", "credentials", "key", "kennwort",
               "passwd", "password", "passwort", "pwd", "schlüssel", "secret", "token"),
}
#: Characters before a span that the labelers read.
_BEFORE = 24


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    doubled = lambda x, i: F.when(i % 2 == 1, x * 2 - F.when(x > 4, 9).otherwise(0)).otherwise(x)
    total = F.aggregate(F.transform(F.filter(F.split(digits, ""), lambda x: x != ""), lambda x, i: doubled(x.cast("int"), i)),
                        F.lit(0), lambda total, x: total + x)
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(digits.between(16, 19), _luhn(value)).otherwise(False)
    return digits.between(8, 15) if kind == "phone" else F.lit(True)


#: Spans placed one after another; blocks of them are placed on their own.
_BLOCK = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time."""
    return F.transform(F.array(value), use)[0]


def _found(kind: str, text: Column) -> Column:
    """Spans of one kind: the lengths of the matches and of the text between them add up.

    Adding a span copies those before it, so they are added up block by block.
    """
    pattern = PATTERNS[kind]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(hits, F.split(text, pattern, -1), lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["hit"].alias("value"),
                        F.right(piece["gap"], F.lit(_BEFORE)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def place_block(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), nothing.alias("spans")), place, lambda state: state["spans"])

    def place_all(blocks: Column) -> Column:
        length = lambda block: F.aggregate(block, F.lit(0), lambda total, piece: total + F.length(piece["gap"]) + F.length(piece["hit"]))
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda starts, block: F.array_append(starts, F.element_at(starts, -1) + length(block)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), place_block))

    blocks = _once(F.filter(pieces, lambda piece: piece["hit"].isNotNull()), lambda pieces: F.transform(
        F.sequence(F.lit(0), F.size(pieces), F.lit(_BLOCK)), lambda first: F.slice(pieces, first + 1, _BLOCK)))
    valid = F.filter(_once(blocks, place_all), lambda span: _valid(kind, span["value"]))
    return F.when(text.rlike(_MAY_HOLD[kind]), valid).otherwise(nothing)


def _features(span: Column) -> Column:
    """The span without its text, with the labelers' votes (none for exact patterns) and the classifier's features."""
    judged = lambda of: F.coalesce(*[F.when(span["kind"] == kind, of(kind)) for kind in _SHAPES]).cast("int")
    words = F.split(F.lower(span["before"]), r"[^\p{L}]+")
    issued = lambda kind: F.lit(kind == "secret") & span["value"].rlike("^(?:" + "|".join(KEY_ISSUERS) + ")")
    size = F.least(F.length(span["value"]) / 4, F.lit(12)).cast("int")
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    judged(lambda kind: span["value"].rlike(_SHAPES[kind])).alias("shape"),
                    judged(lambda kind: issued(kind) | F.arrays_overlap(words, F.array(*map(F.lit, FIELDS[kind])))).alias("listed"),
                    judged(lambda kind: span["before"].rlike("[=:(\"'<]\\s*$")).alias("marks"), size.alias("size"))


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``candidates``, all spans of the whole ``text`` by kind and start (null: none)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.withColumn("candidates", F.concat(*[_found(kind, text) for kind in BASE]))
    looser = F.when(text.rlike("[0-9]"), F.concat(*[_found(kind, text) for kind in KINDS if kind not in BASE]))
    free = lambda span: ~F.exists("candidates", lambda own: (own["start"] < span["end"]) & (span["start"] < own["end"]))
    every = F.concat("candidates", F.coalesce(F.filter(looser, free), F.array()))
    return base.withColumn("candidates", F.transform(every, _features))


@dataclass
class SpanClassifier:
    """Log-odds that a span is personal data: a constant and one table per feature."""

    constant: float
    tables: dict[str, dict[str, float]]

    def accepts(self, span: Column) -> Column:
        """Whether to report the span; those with an exact pattern always are."""
        odds = F.lit(self.constant)
        for name, table in self.tables.items():
            if table:
                odds += F.coalesce(F.create_map(*[F.lit(x) for item in table.items() for x in item])[span[name].cast("string")], F.lit(0.0))
        return span["kind"].isin(*BASE) | (odds > 0)


_LABELERS = ("shape", "listed", "marks")
_FEATURES = ("kind", "size")
#: What is assumed of a labeler before any span is seen: how often it says yes to real
#: personal data and to anything else, with the weight of this many spans.
_YES_IF_REAL, _YES_IF_NOT, _ASSUMED = 0.7, 0.2, 2


def fit_spans(spotted: DataFrame, rounds: int = 20) -> SpanClassifier:
    """Fit on the ``candidates`` of all documents; without any to judge it adds none."""
    spans = spotted.select(F.explode("candidates").alias("span")).select("span.*").where(~F.col("kind").isin(*BASE))
    judged = [row.asDict() for row in spans.groupBy(*_LABELERS, *_FEATURES).agg(F.count("*").alias("n")).collect()]
    if not judged:
        return SpanClassifier(-1.0, {})
    for row in judged:  # to begin with, labelers count alike
        row["real"] = (1 + sum(row[name] for name in _LABELERS)) / (2 + len(_LABELERS))

    def share(real: bool, name: str, value: object, assumed: float) -> float:
        weight = lambda row: row["n"] * (row["real"] if real else 1 - row["real"])
        return (assumed * _ASSUMED + sum(weight(row) for row in judged if row[name] == value)) / (_ASSUMED + sum(map(weight, judged)))

    def table(name: str, if_real: dict, if_not: dict) -> dict[str, float]:
        return {str(value): math.log(share(True, name, value, if_real[value]) / share(False, name, value, if_not[value])) for value in if_real}

    def votes(name: str) -> dict[str, float]:
        odds = table(name, {1: _YES_IF_REAL, 0: 1 - _YES_IF_REAL}, {1: _YES_IF_NOT, 0: 1 - _YES_IF_NOT})
        return {"1": max(odds["1"], 0.0), "0": min(odds["0"], 0.0)}

    def fitted() -> SpanClassifier:
        yes, no = (sum(row["n"] * (row["real"] if real else 1 - row["real"]) for row in judged) for real in (True, False))
        return SpanClassifier(math.log((yes + 1) / (no + 1)), {name: votes(name) for name in _LABELERS})

    for _ in range(rounds):
        labelers = fitted()
        for row in judged:
            odds = labelers.constant + sum(labelers.tables[name][str(row[name])] for name in _LABELERS)
            row["real"] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    final = fitted()
    for name in _FEATURES:
        even = dict.fromkeys({row[name] for row in judged}, 1 / len({row[name] for row in judged}))
        final.tables[name] = table(name, even, even)
    return final


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (code points) of all personal data."""
    plain = lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))
    spotted = docs if "candidates" in docs.columns else with_candidates(docs)
    return spotted.withColumn("spans", F.transform(F.filter("candidates", classifier.accepts), plain)).drop("candidates")


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets."""
    row = docs.select(F.struct("*").alias("row"), "text")
    spans = F.array_sort(F.transform("spans", lambda span: F.struct(span["start"], span["end"], span["kind"].alias("kind"))))

    def mask(state: Column, span: Column) -> Column:
        text = F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), F.lit("["), span["kind"], F.lit("]"))
        free = span["start"] >= state["at"]
        return F.struct(F.when(free, span["end"]).otherwise(F.greatest(state["at"], span["end"])).alias("at"),
                        F.when(free, text).otherwise(state["text"]).alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), mask, rest)
    found = find_personal_data(row, classifier).withColumn("masked", F.when(F.size("spans") > 0, masked).otherwise(F.col("text")))
    return found.select(*[F.col("masked").alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
