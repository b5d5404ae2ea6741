import os
import re
from collections import Counter

from pyspark.sql import functions as F

from pitwall.llm import mixing, personal_data


def luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


CHECKS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part) <= 255 for part in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(re.sub("[^0-9]", "", s)) <= 19 and luhn(re.sub("[^0-9]", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def test_exact_kinds_equal_plain_matching(spark, data_root, odd_documents):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    for docs in (odd_documents, documents):
        spotted = personal_data.with_candidates(docs)
        found = personal_data.find_personal_data(spotted, personal_data.fit_spans(spotted)).collect()
        for row in found:
            expected = [(kind, m.start(), m.end()) for kind, (pattern, valid) in CHECKS.items()
                        for m in re.finditer(pattern, row.text or "") if valid(m[0])]
            assert [tuple(span) for span in row.spans if span.kind in CHECKS] == expected


def test_secrets_are_added_and_masked(odd_documents):
    classifier = personal_data.fit_spans(personal_data.with_candidates(odd_documents))
    masked = personal_data.mask_personal_data(odd_documents, classifier)
    assert masked.columns == odd_documents.columns
    texts = {row.doc_id: row.text for row in masked.collect()}
    assert texts[11] == 'card [card] and 4111111111111112; token = "[secret]"'
    assert texts[10] == "mail [email][email] or [ip], not 10.0.0.256, call [phone] now"
    assert texts[4] is None and texts[5] == ""


def test_very_long_matches(spark):
    # Made-up texts of one unbroken run each.
    runs = ["a." * 100_000 + "b", "1" * 200_000, "1 " * 100_000, "x@" + "a." * 100_000 + "b", "+1" + "(" * 200_000]
    docs = spark.createDataFrame([(text,) for text in runs], "text string")
    found = [row.n for row in personal_data.with_candidates(docs).select(F.size("candidates").alias("n")).collect()]
    assert found == [0, 0, 0, 1, 0]


def targets_by_hand(sizes):
    """Share all words by weight; whoever exceeds three times its size stops there."""
    order = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: (5, 2, 1)[nth % 3] for nth, name in enumerate(order)}
    full: dict = {}
    while True:
        free = [name for name in order if name not in full]
        rest = sum(sizes.values()) - sum(full.values())
        shares = {name: rest * weight[name] / sum(weight[other] for other in free) for name in free}
        over = [name for name in free if shares[name] > 3 * sizes[name]]
        if not over:
            return full | shares
        full |= {name: 3 * sizes[name] for name in over}


def test_targets_equal_sharing_by_hand(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 5, None: 300}, {"a": 1, "b": 1, "c": 1000}, {"x": 0, "y": 7}, {"x": 0}, {None: 4}):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {row.source: row.target for row in mixing.source_targets(table).collect()}
        expected = targets_by_hand(sizes)
        assert found.keys() == expected.keys()
        assert all(abs(found[name] - expected[name]) < 1e-6 for name in sizes)


def test_mix_comes_near_its_targets(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    sizes = mixing.sized(docs)
    rates = {row.source: row for row in mixing.mixing_rates(sizes).collect()}
    taken = Counter()
    mixed = mixing.mix_sources(docs)
    for row in mixed.select("source", "text").collect():
        taken[row.source] += len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
    assert mixed.columns == docs.columns
    for source, row in rates.items():
        assert abs(taken[source] - row.target) <= 0.05 * row.target + 200
    assert max(row["count"] for row in mixed.groupBy("doc_id").count().collect()) <= 3


def test_mixing_odd_documents_agrees_between_runs(odd_documents):
    first, second = (sorted(map(str, mixing.mix_sources(odd_documents).collect())) for _ in range(2))
    assert first == second
    assert mixing.mix_sources(odd_documents.where("false")).count() == 0
