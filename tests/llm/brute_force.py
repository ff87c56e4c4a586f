"""Reference implementations of the operators, using brute force or the tokenizer libraries."""

import base64
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from curbside.llm.bpe import DEFAULT_RANKS, SPLIT_PATTERN
from curbside.llm.token_files import DEFAULT_TOKENIZER
from curbside.llm.token_ids import tokenizer_file


def read_bpe_ranks(name: str = DEFAULT_RANKS) -> dict[bytes, int]:
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def load_tiktoken_encoding(name: str = DEFAULT_RANKS) -> tiktoken.Encoding:
    ranks = read_bpe_ranks(name)
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_reference_tokenizer(
    rows: list[tuple], name: str = DEFAULT_TOKENIZER
) -> list[tuple]:
    encode = Tokenizer.from_file(tokenizer_file(name)).encode
    return [
        (doc_id, encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(items, width: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def compute_coverage_mask(items, width: int, predicate) -> list[bool]:
    """Return a mask of the items covered by any window that satisfies `predicate`."""
    mask = [False] * len(items)
    for start, window in enumerate(windows(items, width)):
        if predicate(window):
            mask[start : start + width] = [True] * width
    return mask


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run) for flag, run in groupby(range(len(mask)), mask.__getitem__) if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def without_repeated_bytes(rows: list[tuple], width: int) -> list[tuple]:
    """Return (id, removed spans, remaining bytes) for each row."""
    texts = [
        (float("inf") if id_ is None else id_, (text or "").encode())
        for id_, text in rows
    ]
    min_ids = {
        ngram: id_
        for id_, text in sorted(texts)[::-1]
        for ngram in windows(text, width)
    }
    result = []
    for (doc_id, _), (id_, text) in zip(rows, texts, strict=True):
        mask = compute_coverage_mask(
            text, width, lambda window, id_=id_: min_ids[window] < id_
        )
        deduped = bytes(
            byte for byte, removed in zip(text, mask, strict=True) if not removed
        )
        result.append((doc_id, mask_to_spans(mask), deduped))
    return result


def without_repeated_passages(rows: list[tuple], width: int) -> list[tuple]:
    """Return (id, removed spans, remaining words) for each row."""
    counts = Counter(
        ngram for _, text in rows for ngram in windows(split_on_whitespace(text), width)
    )
    result = []
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        mask = compute_coverage_mask(words, width, lambda window: counts[window] > 1)
        deduped = " ".join(
            word for word, removed in zip(words, mask, strict=True) if not removed
        )
        result.append((doc_id, mask_to_spans(mask), deduped))
    return result


def shingles(text: str | None, width: int) -> frozenset:
    words = split_on_whitespace(lowercase_ascii(text))
    return frozenset(windows(words, min(width, len(words))) if words else ())


def find_similar_pairs(
    sets: list[frozenset], threshold: float
) -> list[tuple[int, int]]:
    min_similarity = Fraction(str(threshold))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and overlap >= min_similarity * (len(a) + len(b) - overlap)
    ]


def find_connected_components(
    n_nodes: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in `range(n_nodes)`."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def cluster_by_jaccard(rows: list[tuple], width: int, threshold: float) -> list[tuple]:
    """Return (id, shingle count, minimum id in the component, component size) for each row."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    result = []
    for i, component in enumerate(
        find_connected_components(
            len(rows), find_similar_pairs(shingle_sets, threshold)
        )
    ):
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        result.append(
            (rows[i][0], len(shingle_sets[i]), min(ids, default=None), len(component))
        )
    return result


def compute_quality_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(windows(words, 8))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        sum(compute_coverage_mask(words, 8, lambda window: counts[window] > 1)),
    )


def contamination(
    rows: list[tuple], benchmark_items: list[tuple], width: int
) -> list[tuple]:
    """Return (id, word count, matched word positions, matched item ids) for each row."""
    inverted_index = {}
    for item_id, text in benchmark_items:
        words = extract_normalized_words(text)
        for window in windows(words, min(width, len(words))) if words else ():
            inverted_index.setdefault(window, set()).add(item_id)
    lengths = set(map(len, inverted_index))
    result = []
    for doc_id, text in rows:
        words = extract_normalized_words(text)
        hits = set()
        item_ids = set()
        for length in lengths:
            for start, window in enumerate(windows(words, length)):
                if window in inverted_index:
                    hits.update(range(start, start + length))
                    item_ids.update(inverted_index[window])
        result.append(
            (doc_id, len(words), sorted(hits), sorted(map(str, item_ids - {None})))
        )
    return result
