"""Test PII detection against simple regexes, and disclosure risk against reference counts.

All addresses, numbers and names in these tests are synthetic.
"""

import math
import random
import re
from collections import defaultdict

import pytest

from farebox.llm import jaccard, privacy
from farebox.llm.privacy import RedactionPolicy
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    create_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.steps import watching
from tests.support import rows


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def is_card(value):
    weighted_digits = [
        int(digit) * (1 + n % 2)
        for n, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        12 <= len(weighted_digits) <= 19
        and sum(x // 10 + x % 10 for x in weighted_digits) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_mentions(text):
    for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items():
        for match in re.finditer(pattern, text or ""):
            if is_valid(match[0]):
                normalised = (
                    extract_digits(match[0])
                    if kind in ("card", "phone")
                    else match[0].lower()
                )
                yield *match.span(), kind, normalised


def reference_spans(texts, policy):
    mentions = [list(find_pii_mentions(text)) for text in texts]
    docs_by_entity, docs_by_term, docs_by_pair, term_spans = (
        defaultdict(set) for _ in range(4)
    )
    for doc_id, text in enumerate(texts):
        for _, _, *entity in mentions[doc_id]:
            docs_by_entity[tuple(entity)].add(doc_id)
        for match in re.finditer(r"[^\W_]+", text or ""):
            term, (start, end) = match[0].lower(), match.span()
            docs_by_term[term].add(doc_id)
            if not any(
                start < pii_end and pii_start < end
                for pii_start, pii_end, _, _ in mentions[doc_id]
            ):
                term_spans[doc_id, term].add((start, end, "term"))
                for pii_start, pii_end, *entity in mentions[doc_id]:
                    if max(start - pii_end, pii_start - end) <= policy.reach:
                        docs_by_pair[term, tuple(entity)].add(doc_id)

    spans = [{mention[:3] for mention in doc_mentions} for doc_mentions in mentions]
    for (term, entity), pair_docs in docs_by_pair.items():
        information_content = math.log(len(texts) / len(docs_by_entity[entity]))
        smoothed_count = len(pair_docs) if len(pair_docs) > 1 else policy.lone_weight
        pmi = information_content + math.log(
            smoothed_count / (smoothed_count + len(docs_by_term[term] - pair_docs))
        )
        if pmi >= information_content / policy.strictness:
            for doc_id in pair_docs:
                spans[doc_id] |= term_spans[doc_id, term]
    return {
        doc_id: sorted(
            doc_spans, key=lambda span: (span[0], privacy.SPAN_KINDS.index(span[2]))
        )
        for doc_id, doc_spans in enumerate(spans)
        if doc_spans
    }


def test_sensitive_spans_match_reference(spark, data_dir):
    rng = random.Random(0)
    fragments = [
        "a",
        "B",
        "@",
        ".",
        ".",
        "1",
        "255",
        "256",
        "007",
        " ",
        "-",
        "+",
        "(",
        "_",
        "𝒜",
        "4111",
    ]
    texts = [
        *(
            None,
            "",
            "a@b.c_d@e.f",
            "1.2.3.4.5.6.7.8 300.1.1.1.1 00000000000000000001.0.0.0",
        ),
        *("𝒜 +4222 2222 22222 é", "4111-1111-1111-1111 4111111111111112"),
        *("".join(rng.choices(fragments, k=150)) for _ in range(150)),
        *(
            f"{generate_text(n, 40)} Quillon Ann@Example.org {generate_text(-n, 40)} quillon"
            for n in range(1, 5)
        ),
        *(text for (text,) in read_sample_rows(data_dir, "documents", "text")),
    ]
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [*enumerate(texts), (2, texts[2]), (None, texts[2])]
    )
    span_rows = rows(
        privacy.find_sensitive_spans(
            add_conflicting_columns(docs_df, "spans kind start entity")
        )
    )
    spans = {
        doc_id: [(span.start, span.end, span.kind) for span in doc_spans]
        for doc_id, doc_spans in span_rows
    }
    assert spans == reference_spans(texts, RedactionPolicy())
    assert {kind for doc_spans in spans.values() for _, _, kind in doc_spans} == {
        *REFERENCE_DETECTORS,
        "term",
    }


EXPECTED_REDACTIONS = {
    "the Zorvath clinician: ann@example.org": "the  cli*: [EMAIL]",
    "𝒜 ANN@example.org\N{BOM} the zorvath clinician": "𝒜 [EMAIL]\N{BOM} the  cli*",
    "the clinician is elsewhere": "the clinician is elsewhere",
    "call +4222 2222 22222 or 10.0.0.1": "call [PHONE] or [IP]",
    "a" * 300_000 + " @ " + "1" * 300_000: "a" * 300_000 + " @ " + "1" * 300_000,
    "x@y" + ".z" * 50_000: "[EMAIL]",
    "é 10.0.0.2; " * 20_000: "é [IP]; " * 20_000,
    "": "",
    None: None,
    # Terms that are common outside PII contexts do not disclose any identifier.
    **{f"call 𝒜 or é {n}": f"call 𝒜 or é {n}" for n in range(5)},
} | {f"the climate {'x' * n}": f"the climate {'x' * n}" for n in range(60)}


def test_masks_entities_and_generalises_or_removes_quasi_identifiers(spark):
    docs_df = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, enumerate(EXPECTED_REDACTIONS)),
        "spans doc wide",
    )
    redacted_df = privacy.sanitise(docs_df)
    assert redacted_df.columns == docs_df.columns
    actual = collect_by_id(redacted_df)
    assert [actual[n].text for n in sorted(actual)] == list(
        EXPECTED_REDACTIONS.values()
    )
    assert {row.spans for row in actual.values()} == {"clash"}


def test_masks_surname_near_unique_identifier_after_deduplication(spark):
    texts = ["please write to Quillon at ann@example.org"] * 2
    texts += [f"please write to desk{n} at noon" for n in range(60)]
    deduplicated_df = jaccard.keep_one_per_group(
        create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))
    )
    redacted = dict(rows(privacy.sanitise(deduplicated_df)))
    assert redacted == {0: "please write to  at [EMAIL]"} | dict(
        enumerate(texts[2:], 2)
    )


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (RedactionPolicy(), "heron  [EMAIL]"),
        (RedactionPolicy(lone_weight=1), "  [EMAIL]"),
    ],
)
def test_smoothing_ignores_chance_cooccurrence_but_masks_exclusive_term(
    spark, policy, expected
):
    texts = [
        "heron Quillon ann@example.org",
        "a heron",
        "the heron",
        *["plain words"] * 60,
    ]
    redacted = dict(
        rows(
            privacy.sanitise(
                create_df(spark, DOCUMENT_SCHEMA, enumerate(texts)), policy
            )
        )
    )
    assert redacted == dict(enumerate([expected, *texts[1:]]))


def test_masks_injected_surnames_with_full_recall_and_high_precision(spark):
    texts = [generate_text(n, 300) for n in range(400)]
    injected = {(n, f"Quillon{n}") for n in range(60)}
    for n, surname in injected:
        texts[n] += f" {surname} desk{n}@example.org {generate_text(1000 + n, 30)}"
    span_rows = rows(
        privacy.find_sensitive_spans(
            create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))
        )
    )
    term_spans = [
        (n, span) for n, spans in span_rows for span in spans if span.kind == "term"
    ]
    masked = {(n, texts[n][span.start : span.end]) for n, span in term_spans}
    assert injected <= masked and len(injected) / len(masked) > 0.9


def test_everywhere_policy_masks_quasi_identifier_when_name_is_absent(spark):
    texts = ["Dr. Vane takes xylo", "xylo for dr. vane", "only xylo", "Dr. Vanes"]
    texts += ["takes for"] * 60
    policy = RedactionPolicy(names=("Dr. Vane",), everywhere=True)
    redacted = collect_by_id(
        privacy.sanitise(create_df(spark, DOCUMENT_SCHEMA, enumerate(texts)), policy)
    )
    expected = ["[NAME] takes ", " for [NAME]", "only ", "Dr. Vanes", "takes for"]
    assert [redacted[n].text for n in range(5)] == expected


@pytest.mark.parametrize(
    "texts", [[], ["hello a@b.c"] * 3], ids=["empty", "entity in every text"]
)
def test_empty_or_uniform_corpus_has_no_quasi_identifiers(spark, texts):
    redacted_df = privacy.sanitise(create_df(spark, DOCUMENT_SCHEMA, enumerate(texts)))
    assert rows(redacted_df, "text") == [("hello [EMAIL]",)] * len(texts)


def test_term_search_keeps_one_partition_per_shard(spark):
    docs_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, f"{generate_text(n, 30)} a{n}@example.org") for n in range(40)],
    )

    def count_partitions(df):
        return df.rdd.getNumPartitions() if "entities" in df.columns else None

    with watching(count_partitions) as partition_counts:
        privacy.find_sensitive_spans(docs_df)
    assert set(partition_counts) == {
        None,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    }


def test_masks_term_exactly_at_threshold(spark):
    texts = ["Quillon heron ann@example.org", "a heron", *["plain words"] * 6]
    redacted_df = privacy.sanitise(
        create_df(spark, DOCUMENT_SCHEMA, enumerate(texts)),
        RedactionPolicy(strictness=1),
    )
    assert dict(rows(redacted_df))[0] == " heron [EMAIL]"
