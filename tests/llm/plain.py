"""Plain Python reference implementations of the pipeline's operators."""

import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import xxhash
from tokenizers import Tokenizer

from shelfwatch.llm.tokens import ID_TYPE, tokenizer_path
from tests.compare import rows
from tests.llm.corpora import reference_words


def reference_counts(doc_id, text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def reference_simhash(text):
    words = reference_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    components = []
    for fingerprint in set(fingerprints):
        adjacent = [
            component
            for component in components
            if any(
                ((fingerprint ^ other) % 2**64).bit_count() <= max_distance
                for other in component
            )
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{fingerprint}.union(*adjacent)]
    return {
        fingerprint: component for component in components for fingerprint in component
    }


def reference_groups(docs):
    hashed_docs = [(row[0], reference_simhash(row[1])) for row in docs]
    component_by_hash = reference_components([simhash for _, simhash in hashed_docs], 2)
    docs_with_id = [
        (doc_id, simhash) for doc_id, simhash in hashed_docs if doc_id is not None
    ]
    return [
        (
            *doc,
            min(
                (
                    other_id
                    for other_id, simhash in docs_with_id
                    if simhash in component_by_hash[doc[1]]
                ),
                default=None,
            ),
        )
        for doc in hashed_docs
    ]


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


IDENTIFIERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in IDENTIFIERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_chunks(docs, chunk_size, path=None):
    tokenizer = Tokenizer.from_str(
        Path(path or tokenizer_path()).read_text(encoding="utf-8")
    )
    for doc_id, text, *_ in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range(len(token_ids), 0, -chunk_size)[::-1]]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], ID_TYPE
            ).tobytes()


def sequence_lengths(packed, capacity):
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == lengths[sequence_id] and offset + length <= capacity
        lengths[sequence_id] += length
    return list(lengths.values())
