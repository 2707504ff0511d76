"""Test PII detection against simple regexes, and disclosure risk against in-memory counts.

All addresses, numbers and names in these tests are fictitious.
"""

import math
import random
import re
from collections import Counter

from courseloom.llm.queries import personal_data
from courseloom.llm.sanitisation import sanitise
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    sha256,
    get_texts_by_id,
)
from tests.support import read_table_rows


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_valid_card_number(digits):
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: is_valid_card_number(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def get_span_tuples(row):
    return [tuple(span.values()) for span in row["spans"]]


def test_pii_spans_match_reference_regexes(spark, nothing_is_small):
    fragments = "a@b.c _d @ . - é \U0001f600 +1 ( ) 555 0255 256 10.0. 1.2 4111 1111 4242424242424242"
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*fragments.split(), " ", " "], k=25)) for _ in range(1_500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "x@y" + ".z" * 50_000,
        "0" * 99 + "1.2.3.4.5",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = collect_by_doc_id(sanitise(documents(spark, rows), max_disclosure=2))
    expected = {
        doc_id: find_reference_spans(text)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    assert {doc_id: get_span_tuples(row) for doc_id, row in result.items()} == expected
    assert (
        min(Counter(span[0] for spans in expected.values() for span in spans).values())
        > 5
    )
    assert all(
        expected[n] or result[n]["text"] == text
        for n, text in get_texts_by_id(rows).items()
    )


def test_quasi_identifiers_are_generalised_or_removed(spark):
    filler = "and so on " * 15
    texts = [
        f"The Zyxwick harbourmaster {n}: ann@example.com {filler}ZYXWICK"
        for n in range(3)
    ]
    texts += [f"The hard part {n} {filler}" for n in range(40)]
    texts += ["Call +1 555 010 0199 for Quibble", "é +424242424242 overlaps"]
    texts += ["\U0001f600 bo@example.org " * 20_000]
    result = collect_by_doc_id(
        sanitise(documents(spark, list(enumerate(texts))), min_support=3)
    )
    assert result[0]["text"] == f"The [REMOVED] har* 0: [EMAIL] {filler}[REMOVED]"
    first_spans = [("removed", 4, 11), ("generalised", 12, 25), ("email", 29, 44)]
    assert get_span_tuples(result[0])[:3] == first_spans
    assert all(result[n]["text"] == texts[n] for n in range(3, 43))
    assert result[43]["text"] == "Call [PHONE] for Quibble"
    assert result[44]["text"] == "é [PHONE][CARD] overlaps"
    assert result[45]["text"] == "\U0001f600 [EMAIL] " * 20_000


def test_quasi_identifiers_are_detected_at_any_distance_from_pii(
    spark, nothing_is_small
):
    filler = "and so on " * 200
    texts = [
        f"Dear Zyxwick, {filler}ann@example.com",
        f"Dear {filler}Zyxwick ann@example.com",
    ]
    texts += [f"Dear {filler}"] * 40 + ["Müller@example.org", "Müll"]
    result = collect_by_doc_id(sanitise(documents(spark, list(enumerate(texts)))))
    assert result[0]["text"] == f"Dear [REMOVED], {filler}[EMAIL]"
    assert result[1]["text"] == f"Dear {filler}[REMOVED] [EMAIL]"
    assert result[2]["text"] == texts[2]
    assert result[42]["text"] == "[REMOVED][EMAIL]"


def find_reference_revealing_spans(texts):
    """Yield each document's quasi-identifier spans at default settings, using in-memory counts."""
    words, contexts, doc_freq = {}, {}, Counter()
    for doc_id, text in texts.items():
        words[doc_id] = [
            (m[0].lower(), *m.span()) for m in re.finditer(r"[^\W_]+", text)
        ]
        mentions = [
            ((kind, text[start:end]), start, end)
            for kind, start, end in find_reference_spans(text)
        ]
        contexts[doc_id] = {
            (entity, term, word)
            for entity, *_ in mentions
            for word, *_ in words[doc_id]
            for term in (word, f"{word[:3]}*")
        }
        doc_freq.update(
            {term for word, *_ in words[doc_id] for term in (word, f"{word[:3]}*")}
        )
        doc_freq.update({entity for entity, *_ in mentions})
        doc_freq.update({(entity, term) for entity, term, _ in contexts[doc_id]})

    def is_disclosure_risk(entity, term):
        information_content = math.log(len(texts) / doc_freq[entity])
        pmi = information_content + math.log(doc_freq[entity, term] / doc_freq[term])
        return pmi >= 0.95 * information_content

    for doc_id, context in contexts.items():
        risky_terms = {
            (term, word)
            for entity, term, word in context
            if is_disclosure_risk(entity, term)
        }
        removed_words = {
            word for term, word in risky_terms if term != word or len(word) <= 3
        }
        kinds = {
            word: "removed" if word in removed_words else "generalised"
            for _, word in risky_terms
        }
        pii_spans, added_spans = find_reference_spans(texts[doc_id]), []
        for word, start, end in words[doc_id]:
            if word in kinds and not any(
                pii_start <= start and end <= pii_end
                for _, pii_start, pii_end in pii_spans
            ):
                overlaps = any(
                    start < pii_end and pii_start < end
                    for _, pii_start, pii_end in pii_spans
                )
                added_spans.append(("removed" if overlaps else kinds[word], start, end))
        yield doc_id, added_spans


def test_personal_data_query_matches_reference(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    result = collect_by_doc_id(personal_data(spark, sample_dir))
    added_spans = dict(find_reference_revealing_spans(texts))
    assert any(added_spans.values())
    for doc_id, text in texts.items():
        pii_spans, row = find_reference_spans(text), result[doc_id]
        assert row["base_sha256"] == sha256(
            ",".join("{}:{}:{}".format(*span) for span in pii_spans)
        )
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in REFERENCE_DETECTORS}
        ) == Counter(s[0] for s in pii_spans)
        all_spans = sorted(pii_spans + added_spans[doc_id], key=lambda span: span[1])
        assert row["spans"] == ",".join("{}:{}:{}".format(*span) for span in all_spans)
