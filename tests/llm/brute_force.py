"""Brute-force reference implementations of the exact operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_contamination(docs, items, window=13) -> list[tuple]:
    """Return each document's id, word count, matched word count, sorted matching item ids and contamination flag."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    rows = []
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return rows


def expected_repeated_spans(docs, length) -> list[tuple]:
    """Return each document's id, byte length, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    rows = []
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        rows.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return rows


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def expected_components(docs) -> list[tuple]:
    """Return each document's id, shingle count, lowest id in its connected component, and whether the ids match."""
    shingles = [frozenset(map(hash, shingle_set(text))) for _, text in docs]
    components = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingles[i]), len(shingles[j])))
        if (
            components[i] != components[j]
            and 4 * min_size >= 3 * max_size > 0
            and 7 * len(shingles[i] & shingles[j]) >= 3 * (min_size + max_size)
        ):
            components = [
                components[i] if component == components[j] else component
                for component in components
            ]
    rows = []
    for _, members in groupby(
        sorted(range(len(docs)), key=components.__getitem__), components.__getitem__
    ):
        members = list(members)
        min_id = min(
            (docs[i][0] for i in members if docs[i][0] is not None), default=None
        )
        rows += [
            (docs[i][0], len(shingles[i]), min_id, docs[i][0] == min_id)
            for i in members
        ]
    return rows


def neighbours(vectors, queries, k) -> list[tuple]:
    """Return query id, rank, vector id and inner product for each query's top ``k`` neighbours, excluding itself."""
    rows = []
    for query_id, query in queries:
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
        ]
        top_k = sorted(
            candidate for candidate in candidates if candidate[1] != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_product)
            for rank, (neg_product, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def find_base_secrets(text: str | None, group: int = 2) -> list[tuple]:
    """Return ``(kind, start, end)`` spans for the three base secret types.

    For assignments, regex ``group`` 2 selects the value and 0 selects the whole match.
    """
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_pattern, text or "")
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def strip_template_lines(docs, min_documents=5) -> list[tuple]:
    """Return each document's id and its text with lines that match recurring templates removed."""

    def tokenize_line(line: str) -> tuple[str, ...]:
        return tuple(
            "<#>" if re.search(r"[0-9]|.@.|://", token) else token
            for token in line.split()
        )

    def infer_template(tokens: tuple[str, ...]) -> tuple[str, ...] | None:
        counts = [
            support[len(tokens), tokens[:2], *indexed_token]
            for indexed_token in enumerate(tokens)
        ]
        median_support = (
            sorted(counts[2:])[len(counts[2:]) // 2] if counts[2:] else counts[0]
        )
        generalized = tuple(
            token if 2 * count > median_support else "<*>"
            for token, count in zip(tokens, counts)
        )
        noise_floor = (
            0
            if sum(2 * count > median_support for count in counts[2:]) >= 3
            else 0.05 * counts[0]
        )
        candidates = (
            [generalized, tokens]
            if median_support >= max(min_documents, noise_floor)
            else [tokens]
        )
        return next(
            (candidate for candidate in candidates if set(candidate) - {"<#>", "<*>"}),
            None,
        )

    tokenized_docs = [
        set(map(tokenize_line, text.split("\n"))) - {()}
        for text in {text for _, text in docs}
    ]
    templates = {}
    while True:
        unmatched = [
            line for lines in tokenized_docs for line in lines if line not in templates
        ]
        support = Counter(
            (len(line), line[:2], *indexed_token)
            for line in unmatched
            for indexed_token in enumerate(line)
        )
        line_counts = Counter(filter(None, map(infer_template, unmatched)))
        if not (
            new_templates := {
                line: infer_template(line)
                for line in unmatched
                if line_counts[infer_template(line)] >= min_documents
            }
        ):
            break
        templates |= new_templates
    doc_frequency = Counter(
        template
        for lines in tokenized_docs
        for template in set(map(templates.get, lines)) - {None}
    )

    def should_keep(line: str) -> bool:
        return (
            not line.split()
            or doc_frequency[templates.get(tokenize_line(line))] < min_documents
        )

    return [
        (doc_id, "\n".join(filter(should_keep, text.split("\n"))))
        for doc_id, text in docs
    ]


def raked_probabilities(
    token_counts: dict[tuple, int], shares: list[dict], fraction: float
) -> dict[tuple, float]:
    """Return each cell's sampling probability after 1,000 rounds of iterative proportional fitting."""
    weights = dict.fromkeys(token_counts, fraction)
    budget = fraction * sum(token_counts.values())
    for axis, target_shares in list(enumerate(shares)) * 1000:
        marginals = Counter()
        for cell, weight in weights.items():
            marginals[cell[axis]] += token_counts[cell] * min(weight, 1)
        for cell in weights:
            weights[cell] *= (
                budget
                * target_shares[cell[axis]]
                / sum(target_shares.values())
                / marginals[cell[axis]]
            )
    return {cell: min(weight, 1) for cell, weight in weights.items()}
